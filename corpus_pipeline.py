"""Prepares the documents table for language-model training, stage by stage.

Each stage takes what the one before it kept and returns a table of the same
columns; the last one returns the packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import without_benchmark_items
from crashlens.llm.language import UNDETERMINED, identify_languages, learn_languages
from crashlens.llm.line_dedup import without_repeated_lines
from crashlens.llm.near_duplicates import without_near_duplicates
from crashlens.llm.packing import assign_sequences, stored_pieces
from crashlens.llm.storage import read_text_table, use_small_batches
from crashlens.sources.workspace import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text has no language: NULL, empty, or without a letter.

    Without labelled documents no language can be told, but the same texts are dropped.
    """
    use_small_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes lines that occurred earlier, and documents of which nothing is left; ``n_chars`` follows the text."""
    use_small_batches(spark)
    cut = without_repeated_lines(docs).where("removed_lines = 0 OR trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    use_small_batches(spark)
    return without_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return without_benchmark_items(docs, read_text_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 4096: each piece's ids, sequence and offset."""
    use_small_batches(spark)
    pieces = stored_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return assign_sequences(pieces)


STAGES = [("language ID", keep_known_languages), ("line dedup", delete_repeated_lines),
          ("SimHash near-dedup", keep_one_of_near_duplicates), ("benchmark decontamination", drop_benchmark_leaks),
          ("best-fit packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; the result of each but the last is written and read back."""
    docs, folder = read_text_table(spark, tables_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
