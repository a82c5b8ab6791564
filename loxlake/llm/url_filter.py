"""Allow or block web addresses: a short rule list, and a model for all others.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loxlake.llm.exact_duplicates import lower_ascii

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 15


class Rule(NamedTuple):
    """Addresses of a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str


#: Words that mark hosts and paths of unwanted pages: drugs, gambling, adult pages, advertising, link farms, fraud.
_UNWANTED = """adult ads adserver banner-ads bet bets betting bingo bonus-cash buy-followers buy-meds camgirls cams
cash-now casino cheap cheap-meds cheap-watches cialis clickbait click-track crack-serial credit-fix crypto-double
dating-hot doubleclick escort fast-cash free-bets free-iphone free-money free-spins gambling get-rich hot-singles
jackpot keygen levitra link-farm loan-now loans-fast lottery lotto malware miracle-diet nude payday payday-loan
pharmacy-cheap phishing pills poker popunder porn porno prize prize-winner replica replica-bags roulette scam
seo-links serialz sex sexy slot slots spam spam-farm sportsbet spyware sweepstake tracker tracking track-ads viagra
vicodin warez weight-loss-pills win win-big win-cash winner xanax xxx x-rated""".split()
#: Words of ordinary hosts and paths.
_ORDINARY = """academy archive art atlas biology blog books bridge business cafe chemistry city clinic college
community cooking council culture daily data design docs economy education energy engineering family farm film forum
foundation garden gazette geography guide health help history hospital journal kitchen language law library magazine
map market mathematics media medicine museum music nature news notes observatory office opera photo physics poetry
press project recipes research review river school science society software sport station stories street support
theatre times town travel tribune tutorial university valley village weather weekly wiki wildlife workshop""".split()

#: Words that stand in paths of both kinds, so that they alone say nothing.
_EITHER = """best big buy cheap fast free get hot money new now online top""".split()


def sample_addresses(seed: int = 5) -> list[tuple[str, str, bool]]:
    """Labelled (host, path, unwanted) rows built from both word lists and made-up neutral names.

    In the first rows the host tells whether a page is unwanted, in the others only the path does.
    """
    rng = random.Random(seed)
    syllables = [c + v + e for c in "bdfghklmnprstvw" for v in "aeiou" for e in ("", "n", "r", "s", "th")]
    syllables += ["th", "ing", "tion", "er", "on", "ly", "ble", "and", "est", "sch", "eau", "ment"]
    ends = ("com", "org", "net", "example.com", "example.org", "example.net", "co.uk", "de", "fr", "info")
    fronts = ("", "", "www.", "m.", "blog.", "shop.")
    paths = ("", "/", "/index.html", "/en/{}", "/de/{}.html", "/fr/{}/", "/es/{}", "/a/{}", "/{}")
    telling = ("/{}", "/{}/", "/{}/{}", "/{}.html", "/en/{}", "/{}/{}.html", "/a/{}/{}", "/{}-{}/")
    rows = []

    def named(words: Sequence[str], i: int) -> str:
        name = words[i % len(words)]
        if rng.random() < 0.5:
            other = rng.choice(words) if rng.random() < 0.5 else "".join(rng.choices(syllables, k=2))
            name = rng.choice(("{}-{}", "{}{}")).format(*rng.sample([name, other], 2))
        return name

    def neutral() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    for words, unwanted in ((_UNWANTED, True), (_ORDINARY, False), (None, False)):
        for i in range(1200):
            name = named(words, i) if words else neutral()
            rows.append((f"{rng.choice(fronts)}{name}.{rng.choice(ends)}",
                         rng.choice(paths).format(rng.randint(1, 999_999)), unwanted))
    for i in range(4800):
        unwanted = i % 2 == 0
        words = _UNWANTED if unwanted else _ORDINARY
        parts = [named(words, i // 2) if unwanted or rng.random() < 0.7 else neutral(),
                 rng.choice((str(rng.randint(1, 999_999)), neutral(), rng.choice(words)))]
        if rng.random() < 0.6:
            parts = [f"{rng.choice(_EITHER)}-{x}" for x in parts]
        name = rng.choice((f"{rng.choice(_ORDINARY)}.", f"{neutral()}.", f"{neutral()}.", ""))
        rows.append((f"{rng.choice(fronts)}{name}{rng.choice(ends if name else ends[3:6])}", rng.choice(telling).format(*parts), unwanted))
    return rows


def _features(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct n-grams; digits are alike, as page numbers say nothing."""
    grams = set()
    for kind, text in (("h", host), ("p", path)):
        text = "^" + "".join("0" if x.isdigit() else x for x in text) + "$"
        grams.update(kind + text[i:i + n] for n in NGRAMS for i in range(len(text) - n + 1))
    return np.fromiter((zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS for x in grams), dtype=np.int64)


def train_url_model(labelled: Iterable[tuple[str, str, bool]] | None = None, rounds: int = 300,
                    rate: float = 2.0, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the n-gram buckets and, last, the intercept.

    ``labelled`` holds (host, path, unwanted) rows, a table small enough for one process.
    """
    rows = list(labelled if labelled is not None else sample_addresses())
    found = [_features(host, path) for host, path, _ in rows]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in found])
    bucket = np.concatenate(found)
    scale = np.array([1 / np.sqrt(max(len(x), 1)) for x in found])
    target = np.array([float(x[2]) for x in rows])
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(owner, weights[bucket], len(rows)) * scale + weights[-1]
        error = (1 / (1 + np.exp(-score)) - target) / len(rows)
        slope = np.append(np.bincount(bucket, (error * scale)[owner], BUCKETS), error.sum()) + penalty * weights / len(rows)
        squares += slope**2
        weights -= rate * 0.1 * slope / np.sqrt(squares)
    return weights


def unwanted_chance(host: str, path: str, weights: np.ndarray) -> float:
    """Chance, from 0 to 1, that an address is unwanted."""
    found = _features(host, path)
    return float(1 / (1 + np.exp(-(weights[found].sum() / np.sqrt(len(found)) + weights[-1]))))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path up to a query or fragment; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does.

    The rule list is meant to be written by hand: each rule adds a branch to the expression.
    """
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), id_col: str = "page_id", url_col: str = "url",
               weights: np.ndarray | None = None, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``chance`` for every row.

    The longest fitting rule decides; without one, the address is blocked when the model's chance
    that it is unwanted reaches ``threshold``. Null addresses and those without ``://`` have an
    empty host and path and are allowed. Other columns are ignored.
    """
    model = train_url_model() if weights is None else weights

    @F.pandas_udf("double")
    def chance(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([unwanted_chance(h, p, model) if h else 0.0 for h, p in zip(hosts, paths, strict=True)],
                            dtype=float)

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("chance", chance("host", "path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("chance") >= threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"),
                         "chance")
