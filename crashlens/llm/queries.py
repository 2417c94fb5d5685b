"""Entry points: one function of (spark, tables_dir) per operation on the text tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import packing, token_files
from crashlens.llm.clustering import cluster_vectors
from crashlens.llm.decontamination import contaminated_passages
from crashlens.llm.fingerprints import edit_digests, likeness, near_documents
from crashlens.llm.language import identify_languages, learn_languages
from crashlens.llm.line_dedup import without_repeated_lines
from crashlens.llm.near_duplicates import near_duplicate_classes
from crashlens.llm.secrets import PATTERNS, secret_spans
from crashlens.llm.storage import read_text_table, stored
from crashlens.llm.text_quality import judge_quality
from crashlens.llm.url_rules import judge_urls, url_parts
from crashlens.llm.vector_codes import compress_vectors
from crashlens.sources.workspace import job_dir

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Hosts named after such offers; their pages are unwanted under any spelling of the address.
UNWANTED_HOSTS = "casino|free-bets|cheap-pills"


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.stored_pieces(read_text_table(spark, tables_dir, "documents"), tokenizer)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth")
    return packing.assign_sequences(digests)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and returns each document's place and checksum as read back."""
    path = job_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_text_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of each pattern, a checksum of their places, and all places."""
    found = secret_spans(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in PATTERNS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind_order"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id among its near duplicates."""
    classes = near_duplicate_classes(read_text_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return classes.select("doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents contain items of the benchmark."""
    return contaminated_passages(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "benchmark"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, and the rule that decides.

    Without a rule, pages of hosts named after gambling or pill offers are blocked.
    """
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_text_table(spark, tables_dir, "pages").select("page_id", "url")
    unwanted = pages.where(F.regexp_like(url_parts(F.col("url"))[0], F.lit(UNWANTED_HOSTS)))
    return judge_urls(pages, rules, unwanted).select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that occurred earlier."""
    return without_repeated_lines(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of its edited text and of the next document.

    Every hundredth document also gets the number of documents within three bits of it.
    """
    digests = edit_digests(read_text_table(spark, tables_dir, "documents"))
    near = near_documents(digests.where("doc_id % 100 = 0"), digests).withColumnRenamed("fingerprint", "_near")
    digests = digests.join(near, (F.col("fingerprint") == F.col("_near")) & (F.col("doc_id") % 100 == 0), "left")
    return digests.select("doc_id", "n_chars", "edited_sha256", hex_digits("fingerprint").alias("fingerprint"),
                          hex_digits("edited_fingerprint").alias("edited_fingerprint"),
                          likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                          likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "near_documents")


def judged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, by plain rules and by their perplexity, with the counts behind it."""
    return judge_quality(read_text_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's 16-digit code, how far it is from the vector, and that error summed over the vector's label."""
    found = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = stored(found.codes, "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the inertia and a checksum of the centroid of its cluster."""
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), clusters=8, rounds=10, first=drawn, dimension=64)
    members = stored(found.members, "clustered_vectors")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids.tolist()]
    clusters = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def hex_digits(fingerprint: str) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
