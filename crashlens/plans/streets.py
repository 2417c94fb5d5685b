"""Street names of a county that probably mean the same street.

Two names are compared by the pairs of neighbouring characters that they share.  Names
above a similarity have at least one of their rarest pieces in common, so only names that meet in such a piece are
compared.  Pieces that most names have, such as those of STREET, bring no names together.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_by_version
from crashlens.sources.workspace import cut_lineage

Tables = Mapping[str, DataFrame]

_LETTERS = string.ascii_lowercase + string.ascii_uppercase
_DROPPED = " " + string.punctuation


def street_name_variants(t: Tables, least: float = 0.5) -> DataFrame:
    """Pairs of names in a county that share at least ``least`` of their pieces and have the same digits.

    Case, spaces and ASCII punctuation don't matter.  Every name is compared however rare it is, and crashes count once,
    with the name in their current report.  Names of fewer than two characters have no pieces and no variants.
    """
    reports = latest_by_version(t["crash_reports"].select("CRASH_ID", "VERSION_NBR", "CNTY_ID", "RPT_STREET_NAME"), ["CRASH_ID"], "VERSION_NBR")
    names = reports.dropna(subset=["CNTY_ID", "RPT_STREET_NAME"]).groupBy("CNTY_ID", F.col("RPT_STREET_NAME").alias("name")).agg(F.count(F.lit(1)).alias("crashes"))
    plain = F.translate("name", _LETTERS + _DROPPED, string.ascii_uppercase * 2)
    names = names.withColumn("plain", plain).where(F.length("plain") > 1)
    split = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("plain") - 1), lambda i: F.substring("plain", i, F.lit(2))))
    pieces = names.select("CNTY_ID", "name", "crashes", F.regexp_replace("name", "[^0-9]", "").alias("digits"), F.explode(split).alias("piece"))
    uses = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    ordered = pieces.join(uses, "piece").groupBy("CNTY_ID", "name", "crashes", "digits").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("uses", "piece"))), lambda p: p["piece"]).alias("pieces"))
    size = F.size("pieces")
    rarest = F.slice("pieces", F.lit(1), (size - F.ceil(size * F.lit(least)) + 1).cast("int"))
    ordered = cut_lineage(ordered.withColumn("rarest", rarest))
    sides = [ordered.select("CNTY_ID", "digits", F.explode("rarest").alias("piece"),
                            *[F.col(c).alias(f"{c}_{side}") for c in ("name", "crashes", "pieces", "rarest")]) for side in "ab"]
    met = sides[0].join(sides[1], ["CNTY_ID", "digits", "piece"]).where("name_a < name_b")
    met = met.where(F.array_intersect("rarest_a", "rarest_b")[0] == F.col("piece"))  # once a pair
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = shared / (F.size("pieces_a") + F.size("pieces_b") - shared)
    return met.withColumn("similarity", similarity).where(F.col("similarity") >= least).select(
        "CNTY_ID", "name_a", "name_b", "similarity", "crashes_a", "crashes_b")


STREET_NAME_VARIANTS_SQL = r"""
WITH current AS (SELECT DISTINCT ON (CRASH_ID) CNTY_ID AS c, RPT_STREET_NAME AS n FROM crash_reports ORDER BY CRASH_ID, VERSION_NBR DESC),
names AS (SELECT c, n, count(*) AS k, regexp_replace(n, '[^0-9]', '', 'g') AS d,
  regexp_replace(translate(n, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[ -/:-@\[-`{-~]', '', 'g') AS p
  FROM current WHERE c IS NOT NULL AND n IS NOT NULL GROUP BY c, n),
cut AS (SELECT *, list_distinct([p[i:i + 1] FOR i IN range(1, length(p))]) AS s FROM names WHERE length(p) > 1),
pairs AS (SELECT a.c, a.n AS x, b.n AS y, len(list_intersect(a.s, b.s)) AS met, len(a.s) + len(b.s) AS total, a.k AS ka, b.k AS kb
  FROM cut a JOIN cut b ON a.c = b.c AND a.d = b.d AND a.n < b.n)
SELECT c, x, y, met / (total - met), ka, kb FROM pairs WHERE met / (total - met) >= 0.5
"""
