"""Approximate answers for very large or unbounded inputs, with stated error bounds,
and the vehicle graph that links crashes sharing a VIN."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_present
from crashlens.operators.graph import connected_components
from crashlens.operators.relational import top_k
from crashlens.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from crashlens.plans import analyses as A
from crashlens.sources.tables import UNIT_KEY

Tables = Mapping[str, DataFrame]


def approx_distinct_crashes_by_plate_state(t: Tables) -> DataFrame:
    """Estimated distinct crashes per plate state (NULL included), with a relative std. error under 1%."""
    return approx_distinct_by(t["units"], ["VEH_LIC_STATE_ID"], "CRASH_ID", "crashes_est")


def approx_distinct_vehicles_by_make(t: Tables) -> DataFrame:
    """Estimated distinct VINs per make (NULL make included), for makes with a VIN."""
    units = t["units"].where(F.col("VIN").isNotNull())
    return approx_distinct_by(units, ["VEH_MAKE_ID"], "VIN", "vins_est")


def approx_age_quartiles_by_severity(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Exact age count and approximate age quartiles per injury severity (NULL included)."""
    return approx_quantiles_by(t["primary_person"], ["PRSN_INJRY_SEV_ID"], "PRSN_AGE",
                               [0.25, 0.5, 0.75], ["age_p25", "age_p50", "age_p75"], accuracy)


def alcohol_zip_weights(t: Tables) -> DataFrame:
    """(DRVR_ZIP, weight) rows whose weights sum, per ZIP, to its alcohol pair count:
    one row per person with a ZIP, weighted by its unit's number of alcohol rows."""
    persons = t["primary_person"].where(is_present("DRVR_ZIP")).select(*UNIT_KEY, "DRVR_ZIP")
    units = A.alcohol_units(t).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("weight"))
    return persons.join(units, list(UNIT_KEY)).select("DRVR_ZIP", "weight")


def approx_top_alcohol_zips(t: Tables, k: int = 5, capacity: int = 2000) -> DataFrame:
    """Heavy-hitter estimate of the top ``k`` alcohol ZIPs.

    Each estimate undercounts by at most N / (capacity + 1) pairs, N being all
    pairs; with the default capacity that is under 0.05% of N.
    """
    return top_k(heavy_hitters(alcohol_zip_weights(t), "DRVR_ZIP", "weight", capacity),
                 "count_est", ["DRVR_ZIP"], k)


def vin_crash_edges(t: Tables) -> DataFrame:
    """Edges linking each crash of a VIN to that VIN's smallest crash (a star per VIN,
    so a VIN seen in many crashes adds one edge per crash, not one per pair)."""
    seen = t["units"].where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct()
    first = seen.groupBy("VIN").agg(F.min("CRASH_ID").alias("dst"))
    return (seen.join(first, "VIN").where(F.col("CRASH_ID") != F.col("dst"))
            .select(F.col("CRASH_ID").alias("src"), "dst"))


def vehicle_crash_components(t: Tables) -> DataFrame:
    """Crashes linked through shared VINs: each crash of a component of two or more
    crashes, with the component's smallest CRASH_ID and its number of crashes."""
    comps = connected_components(vin_crash_edges(t)).select(
        F.col("node").alias("CRASH_ID"), "component")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("crashes"))
    return comps.join(sizes, "component").select("CRASH_ID", "component", "crashes")
