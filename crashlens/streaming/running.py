"""Running versions of the standard analyses, updated as records arrive.

Each job reads the arriving table as a file stream, at most
``max_files_per_trigger`` files at a time, joins it with tables that
are complete before the stream starts (computed once and stored), keeps the
running answer as stored state (see :mod:`crashlens.streaming.state`).  It runs until everything that has landed
is processed and returns the current result; given a continuous ``trigger``
(for example ``{"processingTime": "1 minute"}``) it starts the query and
returns its handle instead, and :func:`current_result` reads the result.  Counting joins never build their
pairs: the static side is pre-counted per join key, and each arriving row adds
its key's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import labels as L
from crashlens.functions.predicates import all_equal, contains_text, is_present, none_of, one_of
from crashlens.operators.relational import count_rows
from crashlens.plans import analyses as A
from crashlens.sources.tables import SCHEMAS, UNIT_KEY, Tables
from crashlens.streaming.files import read_arrivals
from crashlens.streaming.state import COMPACT_EVERY, materialise, read_running, read_totals, run_running_aggregate, run_running_totals

_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _run(aggregate: DataFrame, state_dir: str, keys: list[str], schema: T.StructType,
         compact_every: int, trigger: dict | None = None):
    """Runs the aggregation until caught up and returns the current value per key;
    with a continuous trigger, starts it and returns the running query."""
    spark = aggregate.sparkSession
    query = run_running_aggregate(aggregate, f"{state_dir}/changes", f"{state_dir}/checkpoint", keys, schema,
                                  compact_every, trigger)
    if query is not None:
        return query
    return read_running(spark, f"{state_dir}/changes", keys, schema)


def current_result(spark: SparkSession, state_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current value per key of a running job started with a continuous trigger."""
    return read_running(spark, f"{state_dir}/changes", keys, schema)


def running_multi_fatality_crashes(spark: SparkSession, persons_landing: str, state_dir: str,
                                   gender: str = L.MALE, more_than: int = 2,
                                   compact_every: int = COMPACT_EVERY,
                                   trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Crashes with more than ``more_than`` killed persons of ``gender`` among the
    person rows arrived so far (repeats count each time); one row, ``value``."""
    persons = read_arrivals(spark, persons_landing, SCHEMAS["primary_person"], max_files_per_trigger=max_files_per_trigger)
    per_crash = (persons.where(all_equal({"PRSN_GNDR_ID": gender, "PRSN_INJRY_SEV_ID": L.KILLED}))
                 .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n")))
    current = _run(per_crash, state_dir, ["CRASH_ID"], _schema(("CRASH_ID", _L), ("n", _L)), compact_every, trigger)
    if not isinstance(current, DataFrame):
        return current
    return count_rows(current.where(F.col("n") > more_than))


def running_non_female_state_counts(spark: SparkSession, persons_landing: str, state_dir: str,
                                    compact_every: int = COMPACT_EVERY,
                                    trigger: dict | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Non-female person rows per licence state (not NULL or 'Other') arrived so far."""
    persons = read_arrivals(spark, persons_landing, SCHEMAS["primary_person"], max_files_per_trigger=max_files_per_trigger)
    counts = (persons.where((F.col("PRSN_GNDR_ID") != L.FEMALE) & none_of("DRVR_LIC_STATE_ID", [L.OTHER_STATE]))
              .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count")))
    return _run(counts, state_dir, ["DRVR_LIC_STATE_ID"],
                _schema(("DRVR_LIC_STATE_ID", T.StringType()), ("count", _L)), compact_every, trigger)


def _run_totals(arrivals: DataFrame, weights: DataFrame, on: list[str], label: str, state_dir: str, trigger: dict | None):
    schema = _schema((label, T.StringType()), ("count", _L))
    query = run_running_totals(arrivals, weights, on, state_dir, schema, trigger)
    return query or read_totals(arrivals.sparkSession, f"{state_dir}/totals", schema)


def running_alcohol_zip_counts(spark: SparkSession, persons_landing: str, t: Tables, state_dir: str,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(arrived person row with a ZIP, alcohol unit row) pairs per ZIP; ``t`` holds units."""
    weights = materialise(A.alcohol_units(t).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("weight")))
    persons = read_arrivals(spark, persons_landing, SCHEMAS["primary_person"], max_files_per_trigger=max_files_per_trigger)
    persons = persons.where(is_present("DRVR_ZIP")).select(*UNIT_KEY, "DRVR_ZIP")
    return _run_totals(persons, weights, list(UNIT_KEY), "DRVR_ZIP", state_dir, trigger)


def running_fatal_no_airbag_makes(spark: SparkSession, persons_landing: str, t: Tables, state_dir: str,
                                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """(arrived killed driver without airbag, unit row of a known make) pairs per make."""
    weights = materialise(t["units"].where(none_of("VEH_MAKE_ID", L.NO_MAKE))
                          .groupBy(*UNIT_KEY, "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("weight")))
    persons = read_arrivals(spark, persons_landing, SCHEMAS["primary_person"], max_files_per_trigger=max_files_per_trigger)
    persons = persons.where(all_equal(
        {"PRSN_TYPE_ID": L.DRIVER, "PRSN_INJRY_SEV_ID": L.KILLED, "PRSN_AIRBAG_ID": L.NOT_DEPLOYED})).select(*UNIT_KEY)
    return _run_totals(persons, weights, list(UNIT_KEY), "VEH_MAKE_ID", state_dir, trigger)


def running_speeding_makes(spark: SparkSession, charges_landing: str, t: Tables, state_dir: str,
                           colours: int = 10, states: int = 25, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """(arrived speeding charge, licensed person, frequent unit) triples per make.

    The colour and state sets come from the complete units table; each
    arriving charge adds, per make, licensed persons x frequent units of its crash.
    """
    persons = A.licensed_persons(t).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("p"))
    units = A.frequent_units(t, colours, states).groupBy("CRASH_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("u"))
    weights = materialise(units.join(persons, "CRASH_ID").select(
        "CRASH_ID", "VEH_MAKE_ID", (F.col("u") * F.col("p")).alias("weight")))
    charges = read_arrivals(spark, charges_landing, SCHEMAS["charges"], max_files_per_trigger=max_files_per_trigger)
    charges = charges.where(contains_text("CHARGE", L.SPEED)).select("CRASH_ID")
    return _run_totals(charges, weights, ["CRASH_ID"], "VEH_MAKE_ID", state_dir, trigger)


def running_hit_and_run_units(spark: SparkSession, units_landing: str, persons_landing: str,
                              state_dir: str, compact_every: int = COMPACT_EVERY,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct unit keys with an arrived hit-and-run unit row and an arrived person
    row holding a listed licence, whichever arrives first; one row, ``value``.

    Both streams feed one keyed state that records which side has been seen,
    so a late side still finds its match, also after a restart.
    """
    units = (read_arrivals(spark, units_landing, SCHEMAS["units"], max_files_per_trigger=max_files_per_trigger)
             .where(F.col("VEH_HNR_FL") == L.HIT_AND_RUN)
             .select(*UNIT_KEY, F.lit(1).alias("hnr"), F.lit(0).alias("lic")))
    persons = (read_arrivals(spark, persons_landing, SCHEMAS["primary_person"], max_files_per_trigger=max_files_per_trigger)
               .where(one_of("DRVR_LIC_TYPE_ID", L.LICENSED))
               .select(*UNIT_KEY, F.lit(0).alias("hnr"), F.lit(1).alias("lic")))
    seen = units.unionByName(persons).groupBy(*UNIT_KEY).agg(F.max("hnr").alias("hnr"), F.max("lic").alias("lic"))
    current = _run(seen, state_dir, list(UNIT_KEY),
                   _schema(("CRASH_ID", _L), ("UNIT_NBR", T.IntegerType()),
                           ("hnr", T.IntegerType()), ("lic", T.IntegerType())), compact_every, trigger)
    if not isinstance(current, DataFrame):
        return current
    return count_rows(current.where((F.col("hnr") == 1) & (F.col("lic") == 1)))
