"""Results of the text operators over the stored tables of a folder.

Each function takes the session and the folder that holds ``documents``, ``pages``, ``labels`` and ``embeddings``,
applies its operator to the whole table, and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.llm.bpe import decode_documents, encode_documents
from loxlake.llm.clusters import cluster_vectors
from loxlake.llm.exact_duplicates import exact_duplicates
from loxlake.llm.main_text import extract_main_text
from loxlake.llm.mixing import mix_sources
from loxlake.llm.near_duplicates import near_duplicate_links
from loxlake.llm.packing import pack_documents
from loxlake.llm.quality import grade_documents, train_quality_model
from loxlake.llm.secrets import find_secrets
from loxlake.llm.tables import stored
from loxlake.llm.token_counts import count_tokens
from loxlake.llm.url_filter import Rule, judge_urls
from loxlake.llm.vector_codes import compress_vectors
from loxlake.operators.joins import join_null_safe

#: Hosts with their subdomains, and paths, that are blocked or allowed whatever the model says.
URL_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
             Rule("org", "/fr/", "allow"))
#: Junk is 0, readable but toxic text 1, and good text 2.
LABEL_GRADE = "CASE WHEN quality = 0 THEN 0 WHEN toxic = 1 THEN 1 WHEN quality = 1 THEN 2 END"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the fixed formats, and all spans."""
    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda x: x.kind != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(fixed), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = decode_documents(encode_documents(_table(spark, folder, "documents")))
    return coded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, from the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = train_quality_model(documents, _table(spark, folder, "labels"), F.expr(LABEL_GRADE))
    return grade_documents(documents, model)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every document piece; each piece fills its sequence."""
    packed = pack_documents(_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays: the latest, which has the largest id."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def unigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document, for sampling and cost estimates."""
    return count_tokens(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and how many documents it is linked with."""
    return near_duplicate_links(_table(spark, folder, "documents"))


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The compressed code of every embedding, with what the codes lose, singly and by label."""
    coded, codebooks = compress_vectors(_table(spark, folder, "embeddings"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_null_safe(coded, by_label, ["label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(_digest(codebooks.ravel().tolist())).alias("codebooks_sha256"), "label")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources have set shares."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, and how tight each cluster and the whole clustering are."""
    members, centroids = cluster_vectors(_table(spark, folder, "embeddings"))
    members = stored(members, "clusters")
    spread = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame([(k, x, sum(spread.values()), _digest(centroids[k].tolist())) for k, x in spread.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
