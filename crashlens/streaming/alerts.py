"""One alert per fatal crash, raised as soon as both a killed person and a report have arrived."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import labels as L
from crashlens.sources.tables import SCHEMAS
from crashlens.streaming.files import append_files, read_arrivals

ALERT_SCHEMA = T.StructType([T.StructField("CRASH_ID", T.LongType()), T.StructField("CNTY_ID", T.IntegerType())])


def fatal_crash_alerts(spark: SparkSession, persons_landing: str, reports_landing: str, state_dir: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Appends an alert with the county of the first report to ``state_dir/alerts`` for every fatal crash.

    Each stream lets only its first row of a crash through, whenever the others come,
    so the join of the two finds each crash once, whichever side is first.  What has been seen is kept
    in the checkpoint, and the file sink writes each batch once; a restart therefore neither loses nor repeats an
    alert.  A crash can be reported years after another record of it, so nothing seen is ever forgotten: run large streams with
    the RocksDB state store.  Returns all alerts once caught up, or the running query for a continuous ``trigger``.
    """
    killed = (read_arrivals(spark, persons_landing, SCHEMAS["primary_person"], max_files_per_trigger=max_files_per_trigger)
              .where(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select("CRASH_ID").dropDuplicates(["CRASH_ID"]))
    reported = (read_arrivals(spark, reports_landing, SCHEMAS["crash_reports"], max_files_per_trigger=max_files_per_trigger)
                .select("CRASH_ID", "CNTY_ID").dropDuplicates(["CRASH_ID"]))
    query = append_files(reported.join(killed, "CRASH_ID"), f"{state_dir}/alerts", f"{state_dir}/checkpoint", trigger=trigger)
    return query or spark.read.schema(ALERT_SCHEMA).parquet(f"{state_dir}/alerts")
