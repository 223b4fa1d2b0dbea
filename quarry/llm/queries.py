"""The corpus operators over whole tables: (spark, folder of tables) -> result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, licenses, main_text, packing, phrases, quality_classifier, quality_rules, repeated_lines, repeats, secret_scan, simhash, toxicity
from quarry.sources import read_table


def compression_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, compression bands and verdict of every document."""
    return quality_rules.quality_measures(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a
    benchmark item, with a digest of the items found."""
    docs, benchmark = (read_table(spark, data_dir, x) for x in ("documents", "benchmark"))
    found = decontamination.contamination(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names in notices and identifier tags."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern and the spans of all, with a
    digest of those found by pattern."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    by_pattern = F.filter("spans", lambda s: s["kind"] != secret_scan.KINDS.index(secret_scan.RANDOM))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.written(by_pattern), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, labels = (read_table(spark, data_dir, x) for x in ("documents", "labels"))
    return quality_classifier.quality_scores(docs, labels)


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, disguised words included."""
    docs, labels = (read_table(spark, data_dir, x) for x in ("documents", "labels"))
    return toxicity.toxicity_scores(docs, labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.page_texts(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.packed(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages that occur elsewhere are removed,
    with a digest of what stays."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because ten or more documents have them, with
    a digest of what stays."""
    cut = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most tightly bound phrases of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
