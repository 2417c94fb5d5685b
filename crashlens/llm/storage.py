"""Reading text tables, and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.workspace import stored

__all__ = ["read_text_table", "stored", "stored_alone", "use_small_batches"]


def use_small_batches(spark: SparkSession) -> None:
    """Sets the session to hand rows to Python a thousand at a time.

    Spark's default of ten thousand suits numbers.  Ten thousand documents take
    tens of megabytes, several times over, in every task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of texts, ready for the operations of this package."""
    use_small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, and Spark removes the shuffle files behind the table as soon as it is written."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return stored(df, name)
    finally:
        spark.conf.set(setting, before)
