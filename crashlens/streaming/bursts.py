"""Bursts of crashes in a county, recognised while reports arrive.

A burst is a session of Spark's session windows.  Reports come in order of ``REPORTED_AT`` and at most 30 days after
the crash, so a watermark a day longer loses none, and the state of a burst goes once no report can change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.tables import SCHEMAS
from crashlens.streaming.files import append_files, read_arrivals

LATEST_DAYS = 30
RESULT_SCHEMA = T.StructType([T.StructField("CNTY_ID", T.IntegerType()), T.StructField("first_crash", T.TimestampType()),
                              T.StructField("last_crash", T.TimestampType()), T.StructField("crashes", T.LongType())])


def crash_bursts(spark: SparkSession, landing_dir: str, state_dir: str, gap: str = "60 minutes", least: int = 3,
                 ended: bool = False, trigger: dict | None = None):
    """Bursts of at least ``least`` crashes, each at most ``gap`` after the one before, that are complete by now.

    ``ended`` says that no further report will come, which completes all bursts.  First reports count, once each;
    those without county or crash time, from before the crash or over 30 days after it are left out.  With a
    continuous ``trigger`` the running query is returned, and the table ``state_dir/bursts`` grows.
    """
    schema = SCHEMAS["crash_reports"]
    # The end is a row of no real county, later than any report.  It moves the watermark past all bursts but its own.
    last = {"CRASH_TS": "9000-01-01", "REPORTED_AT": "9000-01-01", "VERSION_NBR": 1, "CNTY_ID": -1}
    end = spark.range(1 if ended else 0).select(*[F.lit(last.get(f.name)).cast(f.dataType).alias(f.name) for f in schema])
    end.write.mode("append").parquet(f"{state_dir}/end")
    reports = read_arrivals(spark, landing_dir, schema).unionByName(read_arrivals(spark, f"{state_dir}/end", schema))
    delay = F.unix_micros("REPORTED_AT") - F.unix_micros("CRASH_TS")
    first = (reports.where((F.col("VERSION_NBR") == 1) & delay.between(0, LATEST_DAYS * 86_400_000_000))
             .select("CNTY_ID", "CRASH_ID", "CRASH_TS").where("CNTY_ID IS NOT NULL")
             .withWatermark("CRASH_TS", f"{LATEST_DAYS + 1} days").dropDuplicates(["CNTY_ID", "CRASH_ID", "CRASH_TS"]))
    sessions = first.groupBy("CNTY_ID", F.session_window("CRASH_TS", gap)).agg(
        F.min("CRASH_TS").alias("first_crash"), F.max("CRASH_TS").alias("last_crash"), F.count(F.lit(1)).alias("crashes"))
    query = append_files(sessions.where(F.col("crashes") >= least).select(*RESULT_SCHEMA.names), f"{state_dir}/bursts", f"{state_dir}/checkpoint", trigger=trigger)
    return query or read_bursts(spark, state_dir)


def read_bursts(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{state_dir}/bursts")
