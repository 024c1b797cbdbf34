"""Allow or block pages by their URL: host rules first, else the words that a host name is made of.

Host names run words together. A unigram model, counted on the words of page titles, splits
them again by Viterbi. Known names of unwanted sites mark the first hosts; a multinomial naive Bayes
model, fitted on the names and titles of those and of all other hosts, then judges the words of host
and path.
"""

from __future__ import annotations

import copy
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that unwanted sites (gambling, pills, adult content, advertising, scams) are made of, to mark hosts by.
UNWANTED = """
casino win online casino poker jackpot slots free spins roulette bets free bets sport betting bet bonus lotto winner
cheap pills pharmacy viagra cialis meds discount pills weight loss diet pills adult sex xxx porn cams dating escort
ads track ads tracker ad server click banner popup traffic promo affiliate clicks payday loans fast cash get rich quick
crypto profit replica watches cracked warez torrent keygen
"""
#: Names that ordinary sites are made of, to mark hosts by.
ORDINARY = """
news daily times post weather blog journal magazine city library school university college museum science research
history garden recipes kitchen cooking travel guide health clinic hospital music film books review photo art design
open source docs wiki forum help support shop store market bank post office travel rail air sport club football
community church law government council energy water home family kids learning language dictionary maps
"""
#: Words rarer than this share of all counted words are left out, which bounds the vocabulary to a million.
RAREST = 1e-6
LONGEST_WORD = 24
#: Count added to every word of either kind of name.
SMOOTHING = 0.2
#: Chance that any word without a meaning gets a weight of its own from the hosts that have it.
CHANCE = 0.01
#: No word on fewer hosts than this is worth looking at.
LEAST_HOSTS = 3
_TOKEN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """A verdict on all URLs below a host (or its subdomains) whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z as a to z) and path of a URL; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


class NameModel:
    """Word segmentation and naive Bayes over the words of a URL."""

    def __init__(self, words: dict[str, int], prior: float = 0.2):
        classes = [Counter(text.split()) for text in (ORDINARY, UNWANTED)]
        typical = max(1, sum(words.values()) // max(1, len(words)))
        merged = Counter(words)
        for known in classes:
            merged.update({word: typical for word in known})
        total = sum(merged.values())
        self.cost = {word: -math.log(n / total) for word, n in merged.items() if len(word) > 1}
        self.unknown = math.log(total) + 2.0
        both = classes[0] | classes[1]
        sums = [sum(known.values()) + SMOOTHING * len(both) for known in classes]
        chance = [{w: (known[w] + SMOOTHING) / total for w in both} for known, total in zip(classes, sums)]
        self.weight = {w: math.log(chance[1][w] / chance[0][w]) for w in both}
        self.start = math.log(prior / (1 - prior))

    def split(self, name: str) -> list[str]:
        """The likeliest words that make up ``name``; letters that fit no word stand alone or in runs."""
        best, back = [0.0] + [math.inf] * len(name), [0] * (len(name) + 1)
        for end in range(1, len(name) + 1):
            for begin in range(max(0, end - LONGEST_WORD), end):
                piece = name[begin:end]
                cost = best[begin] + self.cost.get(piece, self.unknown + 2.5 * len(piece))
                if cost < best[end]:
                    best[end], back[end] = cost, begin
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]

    def words(self, text: str) -> list[str]:
        """The words that the names in lower-case ``text`` are made of."""
        return [w for name in _TOKEN.findall(text) for w in self.split(name)]

    def fitted(self, hosts: dict[str, tuple[int, int]]) -> NameModel:
        """The model with new weights for words that have (other, unwanted) hosts in too uneven a mix for chance."""
        other, unwanted = (sum(counts) for counts in zip((0, 0), *hosts.values()))
        out = copy.copy(self)
        if not other or not unwanted:
            return out
        usual = unwanted / (other + unwanted)
        learned = {}
        for word, (good, bad) in hosts.items():
            surprise = sum(n * math.log(n / (good + bad) / share) for n, share in ((good, 1 - usual), (bad, usual)) if n)
            if surprise > math.log(len(hosts) / CHANCE):
                learned[word] = math.log((bad + usual) / (good + 1 - usual) * other / unwanted)
        out.weight = self.weight | learned
        return out

    def blocks(self, host: str, path: str) -> bool:
        """Whether the words of host and path are likelier those of an unwanted site."""
        return self.start + sum(self.weight.get(w, 0.0) for w in self.words(f"{host} {path}".lower())) > 0


def _title_words(url_column: str, html_column: str) -> Column:
    """Words of a page's title except the names in its own host, which may be words run together."""
    title = F.regexp_extract(F.col(html_column), r"(?is)<title[^>]*>([^<]*)", 1)
    words, names = (F.split(F.lower(text), r"[^\p{L}]+") for text in (title, url_parts(F.col(url_column))[0]))
    return F.filter(words, lambda word: (word != "") & ~F.array_contains(names, word))


def name_words(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> dict[str, int]:
    """Counts of the words in the titles of all pages, without those rarer than ``RAREST``."""
    words = pages.select(F.explode(_title_words(url_column, html_column)).alias("word"))
    counts = words.groupBy("word").count()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    rows = counts.where((F.col("count") >= F.lit(max(2.0, RAREST * total))) & (F.length("word") <= LONGEST_WORD)).collect()
    return {r["word"]: r["count"] for r in rows}


def fit_names(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> NameModel:
    """Learn the words of unwanted sites from all pages, starting from hosts with known names.

    A word counts once per host, so a site's evidence does not grow with its pages.
    """
    first = NameModel(name_words(pages, url_column, html_column))
    sent = pages.sparkSession.sparkContext.broadcast(first)

    def host_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            kinds: dict[str, int] = {}
            found = set()
            for host, path, title in zip(*(column.to_pylist() for column in batch.columns)):
                if host not in kinds:
                    kinds[host] = int(model.blocks(host, ""))
                    found.update((host, w, kinds[host]) for w in model.words(host.lower()) if w in model.cost)
                found.update((host, w, kinds[host]) for w in (*model.words(path.lower()), *(title or ())) if w in model.cost)
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int32()))], names=["host", "word", "unwanted"]
            )

    host, path = url_parts(F.col(url_column))
    named = pages.select(host.alias("host"), path.alias("path"), _title_words(url_column, html_column).alias("title")).where("host <> ''")
    seen = named.mapInArrow(host_words, "host string, word string, unwanted int").distinct()
    counts = seen.groupBy("word").agg(F.count("*").alias("hosts"), F.sum("unwanted").alias("unwanted"))
    rows = counts.where(F.col("hosts") >= LEAST_HOSTS).collect()
    return first.fitted({r["word"]: (r["hosts"] - r["unwanted"], r["unwanted"]) for r in rows})


def judge_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url", html_column: str = "html") -> DataFrame:
    """All ``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    Of the rules that fit a URL the longest decides. Other URLs are judged by their words; one
    without words is allowed. Columns of the input with those names are replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(fit_names(pages, url_column, html_column))

    @F.arrow_udf("string")
    def by_words(host: pa.Array, path: pa.Array) -> pa.Array:
        model, seen = sent.value, {}
        out = []
        for pair in zip(host.to_pylist(), path.to_pylist()):
            if pair not in seen:
                seen[pair] = None if pair[0] is None else "block" if model.blocks(*pair) else "allow"
            out.append(seen[pair])
        return pa.array(out, pa.string())

    host, path = url_parts(F.col(url_column))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    open_host = F.when(F.col("rule").isNull(), F.col("host"))
    return judged.withColumn("verdict", F.coalesce("rule.verdict", by_words(open_host, F.col("path")))).withColumn("rule", F.col("rule.rule"))
