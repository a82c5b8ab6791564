"""Exact Jaccard join of documents on word shingles, reduced to groups of linked documents.

The Jaccard distance is a metric, so documents near one pivot are grouped without comparing
them with each other. A pivot drawn from a large corpus is at distance 1 from nearly every
document, though, and then says nothing about it. So the first division of the space is by
shared rare shingles: documents within the threshold always share one of their first few
shingles in any fixed order. Pivots then work inside these regions, where documents do overlap.

1. Count shingles over the whole corpus in a table of fixed size; it only sets the order.
2. Each distinct shingle set enters the regions of its first, rarest shingles, as many as
   the threshold requires, with the largest partner size that each still allows.
3. In each region the most central member is the pivot: the one whose rare shingles are most frequent, so that it has
   the fewest of its own. Each of the others is compared with the most central pivot of its regions.
4. Members in the pivot's component are settled. Only pairs with a member outside it are
   compared, and only within the windows that the sizes and places allow; while pivots still
   link documents and many pairs are open, members outside are pivots first.
5. Linked sets are joined into components; equal sets belong together from the start.
6. Where every document's number of links is wanted, all sets of a component are compared with each other,
   as no link leaves a component. Large components are cut into blocks, and each pair of blocks is one row.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.graph import connected_components
from loxlake.llm.hashing import SHINGLE_WORDS, mix, shingle_set, word_hashes
from loxlake.llm.tables import stored, text_rows

#: Counters that order shingles from rare to frequent; their number only affects speed.
COUNTERS = 1 << 20
#: Bits of the filter that keeps unneeded rows where they are; a fuller filter lets more of them pass.
FILTER_BITS = 1 << 25
#: Region keys keep 48 bits, as regions only propose pairs: a rare clash costs a comparison, not a result.
KEY_BITS = 16
#: Another round of pivots is due while more pairs than this many per region member are open.
OPEN_PAIRS = 20
#: Sets, and shingles, in a block of a component; they only affect speed and memory.
BLOCK_SETS, BLOCK_SHINGLES = 128, 1 << 19
#: Sets in a block when single pairs are compared; a row has two blocks of them at most.
PAIR_BLOCK_SETS = 64


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _merged(tables: DataFrame, empty: np.ndarray, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One table from those of all partitions, given as compressed bytes; they meet in small groups."""
    def both(a: bytes, b: bytes) -> bytes:
        if not a or not b:
            return a or b
        return zlib.compress(merge(*(np.frombuffer(zlib.decompress(x), dtype=empty.dtype) for x in (a, b))).tobytes(), 1)

    found = tables.rdd.treeAggregate(b"", lambda total, row: both(total, bytes(row[0])), both)
    return np.frombuffer(zlib.decompress(found), dtype=empty.dtype) if found else empty


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall into each counter."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for hashes in word_hashes(batch["text"]):
                np.add.at(total, _slots(shingle_set(hashes, words)), 1)
        yield pd.DataFrame({"counts": [zlib.compress(np.minimum(total, 2**31 - 1).astype(np.uint32).tobytes(), 1)]})

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(a + b, np.uint32(2**31 - 1))  # a full counter stays full

    return _merged(texts.select("text").mapInPandas(count, "counts binary"), np.zeros(COUNTERS, dtype=np.uint32), add)


def _outline(texts: DataFrame, counts, percent: int, words: int) -> DataFrame:
    """Per document: number of shingles, key of its set, the shingles that open regions, and how frequent these are."""
    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # sets of this partition: copies need not open regions again
        frequency = counts.value
        for batch in batches:
            rows = []
            for doc, hashes in zip(batch["doc_id"], word_hashes(batch["text"]), strict=True):
                shingles = shingle_set(hashes, words)
                n = len(shingles)
                key = int((mix(shingles + np.uint64(n)).sum() if n else np.uint64(0)).astype(np.int64))
                first, central = None, 0.0
                if n and key not in seen and not pd.isna(doc):
                    seen.add(key)
                    order = np.lexsort((shingles, frequency[_slots(shingles)]))
                    rare = shingles[order[:n - -(-percent * n // 100) + 1]]
                    first = (rare >> np.uint64(KEY_BITS)).astype(np.int64)
                    central = float(frequency[_slots(rare)].mean())
                rows.append((doc, n, key, first, central))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "first", "central"])

    return texts.mapInPandas(outline, "doc_id long, n_shingles long, set_key long, first array<long>, central double")


def _maybe_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose integer ``column`` may be among the values of ``wanted``; a join must follow.

    A bitmap of fixed size spares most other rows the shuffle of that join.
    """
    def places(values: pd.Series) -> np.ndarray:
        return (mix(values.to_numpy(dtype=np.int64).astype(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[places(batch[column])] = True
        yield pd.DataFrame({"bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

    bitmap = _merged(wanted.select(column).mapInPandas(mark, "bits binary"), np.zeros(FILTER_BITS // 8, dtype=np.uint8), np.bitwise_or)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def marked(values: pd.Series) -> pd.Series:
        at = places(values)
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    return rows.where(marked(column))


def _chosen(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each wanted ``doc_id``, with the other columns of ``wanted``."""
    return (_maybe_in(texts.where("doc_id is not null"), "doc_id", wanted).join(wanted, "doc_id")
            .dropDuplicates(["doc_id"]))


def _within(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold, by their whole shingle sets.

    Both sides are dealt into blocks, and the pairs between two blocks are compared together. A text that is in many
    pairs then travels once for each block that it meets, not for each pair.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for ids, found, one, two in zip(*(batch[c] for c in ("ids", "texts", "a", "b")), strict=True):
                sets = {doc: shingle_set(x, words) for doc, x in zip(ids, word_hashes(found), strict=True)}
                for a, b in zip(one, two, strict=True):
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        keep.append((a, b))
            yield pd.DataFrame(keep, columns=["a", "b"])

    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    blocks = F.lit(wanted.count() // PAIR_BLOCK_SETS + 1)
    chosen = stored(_chosen(texts, wanted), "compared-texts")  # takes less room than a checkpoint
    placed = pairs.select("a", "b", F.pmod(F.xxhash64("a"), blocks).alias("x"), F.pmod(F.xxhash64("b"), blocks).alias("y"))
    members = (placed.select("x", "y", F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(chosen, "doc_id")
               .groupBy("x", "y").agg(F.collect_list(F.struct("doc_id", "text")).alias("m")))
    return (placed.groupBy("x", "y").agg(F.collect_list(F.struct("a", "b")).alias("p")).join(members, ["x", "y"])
            .select(F.col("m.doc_id").alias("ids"), F.col("m.text").alias("texts"), F.col("p.a").alias("a"), F.col("p.b").alias("b"))
            .mapInPandas(compare, "a long, b long"))


def _pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of one region and different components that sizes and places don't rule out.

    ``left`` rows are the smaller member of a pair (by size, then node). Returns both nodes, ``a`` and ``b``, and how
    central each is.
    """
    other = right.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "reach", "component", "central")))
    fits = (F.struct("n", "node") < F.struct("n_b", "node_b")) & (F.col("n_b") <= F.col("reach")) & (
        F.col("n") <= F.col("reach_b")) & (F.col("component") != F.col("component_b")) & (
        100 * F.col("n") >= percent * F.col("n_b"))
    return left.join(other, "shingle").where(fits).select(F.col("node").alias("a"), F.col("node_b").alias("b"), "central", "central_b")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links)
    return (members.drop("component").join(found, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _components(texts: DataFrame, percent: int, words: int) -> tuple[DataFrame, DataFrame]:
    """Per document its set's key and size, and per set its smallest id (``node``), ``copies`` and ``component``."""
    spark = texts.sparkSession
    counts = spark.sparkContext.broadcast(_shingle_counts(texts, words))
    outline = _outline(texts, counts, percent, words).checkpoint()
    nodes = (outline.where("n_shingles > 0").groupBy("set_key", "n_shingles")
             .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).where("node is not null"))

    first = outline.where("first is not null")
    regions = (first.select(F.explode("first").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("members"))
               .where("members > 1").select("shingle").checkpoint())
    # reach: the largest partner with which the shingles from this place on can still suffice
    place = first.select("doc_id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("first").alias("place", "shingle"))
    reach = F.floor(((100 + percent) * (F.col("n") - F.col("place")) - percent * F.col("n")) / percent).cast("int")
    place = _maybe_in(place.select("shingle", "doc_id", "n", reach.alias("reach")), "shingle", regions)
    small = F.col("reach") >= F.col("n")
    same = first.join(nodes.drop("copies"), ["set_key", "n_shingles"]).select("doc_id", "node", "central").distinct()
    members = (place.join(regions, "shingle").join(same, "doc_id")
               .select("shingle", "node", "n", "reach", "central", F.col("node").alias("component")).distinct().checkpoint())

    def most_central(rows: DataFrame) -> DataFrame:
        place = F.struct("central", "node", "n", "reach", "component")
        return rows.where(small).groupBy("shingle").agg(F.max(place).alias("pivot")).select("shingle", "pivot.*")

    pivots = most_central(members).checkpoint()
    centres = pivots.select("shingle", F.col("node").alias("centre"))
    used = pivots.select("node")

    links = spark.createDataFrame([], "a long, b long")
    linked = 0
    while True:
        near = (_pairs(pivots, members, percent).select(F.col("a").alias("pivot"), F.col("b").alias("member"), "central")
                .union(_pairs(members.where(small), pivots, percent).select("b", "a", "central_b"))
                .groupBy("member").agg(F.max(F.struct("central", "pivot")).alias("first"))
                .select(F.col("member").alias("a"), F.col("first.pivot").alias("b")))
        links = links.unionByName(_within(near, texts, percent, words)).checkpoint()
        members = _labelled(members, links).checkpoint()
        main = members.join(centres, "shingle").where("node = centre").select("shingle", F.col("component").alias("main"))
        outside = members.join(main, "shingle").where("component <> main").drop("main").checkpoint()
        now = links.count()
        # each pair needs a member that can be the smaller one
        sizes = members.groupBy("shingle").agg(F.count("*").alias("all"), F.count_if(small).alias("smaller"))
        work = F.col("open_smaller").cast("double") * F.col("all") + F.col("open").cast("double") * F.col("smaller")
        open_pairs = (outside.groupBy("shingle").agg(F.count("*").alias("open"), F.count_if(small).alias("open_smaller"))
                      .join(sizes, "shingle").agg(F.sum(work)).first()[0] or 0)
        if 10 * (now - linked) < now or not now or open_pairs <= OPEN_PAIRS * members.count():
            break
        linked = now
        pivots = most_central(outside.join(used, "node", "left_anti")).checkpoint()
        used = used.unionByName(pivots.select("node"))
    rest = (_pairs(outside.where(small), members, percent)
            .unionByName(_pairs(members.where(small), outside, percent)).select("a", "b").distinct())
    links = links.unionByName(_within(rest, texts, percent, words))
    found = connected_components(links)

    groups = (nodes.join(found.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
              .select("set_key", "n_shingles", "node", "copies", F.coalesce("component", "node").alias("component")))
    return outline.select("doc_id", "n_shingles", "set_key"), groups


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return text_rows(documents, doc_id=id_col, text=text_col).withColumn("doc_id", F.col("doc_id").cast("long"))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id reachable over links, the document's own included.
    A text shorter than a shingle has its word sequence as its one member. Null and empty texts
    and those of white space have no shingles and link with nothing. A null id gets the id of its
    group, which is null if no other member has one. Ids are unique; a repeated id must repeat its text.
    Other columns are ignored.
    """
    outline, groups = _components(_texts(documents, id_col, text_col), percent, words)
    return (outline.join(groups, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _linked_copies(sets: list[np.ndarray], copies: np.ndarray, own: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the copies of all others that reach the threshold.

    ``own`` tells the sets of the first block; if there are others, only pairs across both blocks count.
    """
    sizes = np.array([len(x) for x in sets])
    names, member = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    total = np.zeros(len(sets), dtype=np.int64)
    for i in np.flatnonzero(own):
        seen = np.zeros(len(names), dtype=bool)
        seen[member[starts[i]:starts[i] + sizes[i]]] = True
        both = np.add.reduceat(seen[member], starts, dtype=np.int64)
        near = 100 * both >= percent * (sizes + sizes[i] - both)
        near[i] = False
        if own.all():
            total[i] = copies[near].sum()
        else:
            near &= ~own
            total[i] += copies[near].sum()
            total[near] += copies[i]
    return total


def _link_counts(groups: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """``node`` and ``others``: how many documents with other shingle sets each set is linked with."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for nodes, copies, own, found in zip(*(batch[c] for c in ("nodes", "copies", "own", "texts")), strict=True):
                sets = [shingle_set(x, words) for x in word_hashes(pd.Series(found))]
                counts = _linked_copies(sets, np.asarray(copies), np.asarray(own, dtype=bool), percent)
                yield pd.DataFrame({"node": nodes, "others": counts})

    sizes = groups.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1")
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    wanted = (groups.join(sizes.select("component", blocks.alias("blocks")), "component")
              .select(F.col("node").alias("doc_id"), "copies", "component", "blocks",
                      F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")).checkpoint())
    member = F.struct("doc_id", "copies", (F.col("block") == F.col("low")).alias("own"), "text")
    rows = (_chosen(texts, wanted).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .groupBy("component", "low", "high").agg(F.collect_list(member).alias("m"))
            .where((F.col("low") == F.col("high")) | F.exists("m", lambda x: ~x.own)))  # a block without partners is done
    return (rows.select(F.col("m.doc_id").alias("nodes"), F.col("m.copies").alias("copies"), F.col("m.own").alias("own"),
                        F.col("m.text").alias("texts"))
            .mapInPandas(compare, "node long, others long").groupBy("node").agg(F.sum("others").alias("others")))


def near_duplicate_links(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80, words: int = SHINGLE_WORDS) -> DataFrame:
    """The groups of ``near_duplicate_groups``, and with how many other documents each one is linked.

    ``n_links`` counts every document whose similarity reaches the threshold, equal ones included, whether or not
    the group holds together without that link. It is 0 for texts without shingles, and null for those of which no
    copy has an id.
    """
    texts = _texts(documents, id_col, text_col)
    outline, groups = _components(texts, percent, words)
    groups = groups.checkpoint()
    counts = groups.join(_link_counts(groups, texts, percent, words), "node", "left").select(
        "set_key", "n_shingles", "component", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return (outline.join(counts, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.when(F.col("n_shingles") == 0, 0).otherwise(F.col("n_links")).alias("n_links")))
