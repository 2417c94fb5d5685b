"""Judges URLs by rules for places, and by a list of unwanted pages.

A listed place is a host and the start of a path.  It covers the host's
subdomains too, and the longest place that covers a URL decides.  A URL that no
rule covers is blocked if it leads to a listed page, however it is written: both
are compared in a canonical form.  Either list may be long, so it is not searched
entry by entry: a Bloom filter of its entries lets possible hits pass, and an
exact join removes the filter's errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

FILTER_BLOCKS = 1 << 20  # 64-bit blocks at most: the filter never exceeds a few megabytes
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty where it is NULL or has no ``://``."""
    text = F.coalesce(url, F.lit(""))
    rest = F.when(F.contains(text, F.lit("://")), F.substring(text, F.instr(text, "://") + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def canonical_url(url: Column) -> Column:
    """The page that a URL leads to; empty where it has no host.

    Left out are the scheme, ``www.``, the usual ports, the fragment, slashes at the end of the path,
    and parameters that only tell where a visitor came from.  The other parameters are put in order.
    """
    host, path = url_parts(url)
    host = F.regexp_replace(host, r"^(?:[^@]*@)?(?:www\.)?|\.?(?::(?:80|443)?)?$", "")
    parameters = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    parameters = F.array_sort(F.filter(parameters, lambda p: (p != "") & ~F.regexp_like(p, F.lit("^(?:utm_[a-z]+|ref|gclid|fbclid)(?:=|$)"))))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", ""), query)).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of those names.

    ``rules`` has ``host``, ``path`` and ``verdict``.  ``rule`` is the deciding
    rule's host and path together, or NULL where none covers the URL; the verdict
    is then ``block`` if the page is among the ``url`` of ``listed``, else ``default``.
    Of rules for the same place, the greatest verdict counts.
    """
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    places = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    labels, lengths = places.agg(F.max(F.size(F.split("host", "[.]"))), F.collect_set(F.length("path"))).first()
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("place"))
    if labels is None:
        judged = pages.withColumn("deciding", F.lit(None).cast("struct<rule:string,verdict:string>"))
    else:
        judged = pages.withColumn("start", F.substring("path", 1, max(lengths))).join(
            stored(_deciding_rules(pages, places, labels, lengths), "url_rules"), ["host", "start"], "left")
    unwanted = listed.select(canonical_url(F.col("url")).alias("place")).where("place != ''").distinct()
    hits = possible_hits(pages.select("place"), unwanted).distinct().join(unwanted, "place", "left_semi")
    judged = judged.join(stored(hits.withColumn("listed", F.lit("block")), "listed_urls"), "place", "left")
    return judged.select(*kept, "host", "path", "deciding.rule", F.coalesce("deciding.verdict", "listed", F.lit(default)).alias("verdict"))


def _deciding_rules(pages: DataFrame, places: DataFrame, labels: int, lengths: list[int]) -> DataFrame:
    """(host, start, deciding): the longest rule that covers each host and start of a path.

    Rules have at most ``labels`` labels in the host, and paths of these ``lengths``.
    """
    places = places.withColumn("place", F.concat("host", F.lit("\n"), "path"))
    pages = pages.withColumn("start", F.substring("path", 1, max(lengths)))
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("host", "[.]")), F.lit(labels))),
                        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    named = pages.select("host", "start").distinct().withColumn("of_host", F.explode(hosts))
    named = named.withColumn("length", F.explode(F.array(*map(F.lit, sorted(lengths))))).where(F.length("start") >= F.col("length"))
    named = named.select("host", "start", F.concat("of_host", F.lit("\n"), F.expr("left(start, length)")).alias("place"))
    hits = possible_hits(named, places).join(places.select("place", F.concat("host", "path").alias("rule"), "verdict"), "place")
    longest = F.struct(F.length("rule"), "place")
    return hits.groupBy("host", "start").agg(F.max_by(F.struct("rule", "verdict"), longest).alias("deciding"))


def possible_hits(named: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``named`` whose ``place`` may be among the listed ones: all that are, and a few that are not.

    The filter has one 64-bit block for every four places, up to ``FILTER_BLOCKS``;
    a place sets up to four bits in one block.
    """
    blocks = min(FILTER_BLOCKS, 1 + listed.count() // 4)

    def hashed(df: DataFrame) -> DataFrame:
        df = df.withColumn("_hash", F.xxhash64("place"))
        bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(_hash, {by}) & 63 AS int))" for by in (40, 46, 52, 58))
        return df.withColumns({"_block": F.pmod("_hash", F.lit(blocks)), "_bits": F.expr(bits)}).drop("_hash")

    bloom = hashed(listed).groupBy(F.col("_block").alias("_listed_block")).agg(F.bit_or("_bits").alias("_listed_bits"))
    fits = (F.col("_block") == F.col("_listed_block")) & (F.col("_bits").bitwiseAND(F.col("_listed_bits")) == F.col("_bits"))
    return hashed(named).join(F.broadcast(bloom), fits, "left_semi").drop("_block", "_bits")
