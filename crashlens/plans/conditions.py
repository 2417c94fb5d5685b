"""Which conditions, in any combination, go with deaths.

Sets of conditions are grown one label at a time.  Only sets that are frequent are grown further, since a set
can't be more frequent than its parts, and units with the same conditions are counted together throughout.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.versions import latest_by_version
from crashlens.plans.patterns import FACTOR_COLUMNS
from crashlens.sources.tables import UNIT_KEY
from crashlens.sources.workspace import cut_lineage

Tables = Mapping[str, DataFrame]


def condition_sets_fatality(t: Tables, one_in: int = 1000) -> DataFrame:
    """Sets of driver factors, light and weather that at least one in ``one_in`` units has, and the share of fatal units.

    Light and weather come from the current report.  ``NA`` and missing labels are no conditions.
    """
    kinds = dict(zip(("light", "weather"), ("LIGHT_COND_ID", "WTHR_COND_ID")))
    reports = latest_by_version(t["crash_reports"].select("CRASH_ID", "VERSION_NBR", *kinds.values()), ["CRASH_ID"], "VERSION_NBR")
    killed = t["primary_person"].where(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select(*UNIT_KEY, F.lit(1).alias("fatal")).distinct()
    factors = F.array_distinct(F.flatten(F.collect_set(F.array(*FACTOR_COLUMNS))))
    units = (t["units"].groupBy(*UNIT_KEY).agg(factors.alias("factors"))
             .join(reports.select("CRASH_ID", *kinds.values()), "CRASH_ID", "left").join(killed, list(UNIT_KEY), "left"))

    def labelled(kind: str, labels: F.Column) -> F.Column:
        return F.transform(F.filter(labels, lambda x: x != "NA"), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("label")))

    items = F.array_sort(F.concat(labelled("factor", F.col("factors")), *[labelled(kind, F.array(column)) for kind, column in kinds.items()]))
    profiles = cut_lineage(units.groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("units"), F.count("fatal").alias("fatal_units")))
    total = profiles.agg(F.sum("units")).first()[0] or 0
    sets = frequent_sets(profiles, ["units", "fatal_units"], F.col("units") * one_in >= total)

    def of_kind(kind: str) -> F.Column:
        return F.transform(F.filter("set", lambda x: x["kind"] == kind), lambda x: x["label"])

    return sets.select(of_kind("factor").alias("factors"), *[F.get(of_kind(kind), F.lit(0)).alias(kind) for kind in kinds],
                       "units", "fatal_units", (F.col("fatal_units") / F.col("units")).alias("fatal_share"))


def frequent_sets(profiles: DataFrame, counts: list[str], frequent: F.Column) -> DataFrame:
    """Every non-empty subset of the sorted arrays ``items`` whose summed ``counts`` satisfy ``frequent``, as ``set``.

    The condition must hold for all parts of a set for which it holds.
    """
    sums = [F.sum(c).alias(c) for c in counts]
    grown = profiles.select(F.slice("items", 1, 0).alias("set"), F.col("items").alias("later"), *counts)
    found = None
    while True:
        # A set is grown by items that come later in the order, so it arises once for each array.
        place = F.posexplode("later").alias("place", "item")
        grown = grown.select("set", "later", *counts, place).select(
            F.concat("set", F.array("item")).alias("set"), F.expr("slice(later, place + 2, size(later))").alias("later"), *counts)
        grown = cut_lineage(grown.groupBy("set", "later").agg(*sums))
        kept = cut_lineage(grown.groupBy("set").agg(*sums).where(frequent))
        found = kept if found is None else found.unionByName(kept)
        if kept.isEmpty():
            return found
        grown = grown.join(kept.select("set"), "set", "left_semi")
