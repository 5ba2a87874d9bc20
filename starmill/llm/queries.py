"""Jobs that run the operators with production settings on the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from starmill.llm.chat import render_per_participant
from starmill.llm.decontamination import Benchmark
from starmill.llm.licenses import scan_licenses
from starmill.llm.mixing import sample_mixture
from starmill.llm.neighbour_votes import fit_knn
from starmill.llm.quality_rules import apply_quality_rules
from starmill.llm.recipe import NUM_SHARDS, source_to_domain, build_mixture_levels
from starmill.llm.sharding import assign_shards, record_size
from starmill.llm.simhash import near_duplicate_classes
from starmill.llm.substrings import remove_repeated_spans

__all__ = [
    "chat_samples",
    "contamination_report",
    "license_report",
    "near_duplicate_report",
    "quality_rule_report",
    "quality_scores",
    "repeated_span_report",
    "shard_manifest",
    "source_mixture",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table from the file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each license notice with its coverage and span; a document with no notices gets one row of nulls."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", inline_outer("license_matches")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    scanned = Benchmark(read_table(spark, data_dir, "benchmark")).scan(
        read_table(spark, data_dir, "documents")
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for quality, excluding a 25% holdout set from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    scored = fit_knn(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    sized_docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        record_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(sized_docs, shards).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mixture(
    spark: SparkSession, data_dir: str, max_epochs: int = 2
) -> DataFrame:
    """Sample a mixture with as many tokens as the corpus, using the recipe's weights."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", source_to_domain()
    )
    return sample_mixture(
        docs, build_mixture_levels("domain"), max_epochs=max_epochs
    ).select(
        "doc_id",
        "epoch",
        "domain",
        "lang",
        "source",
        "n_tokens",
        "n_taken",
        "token_offset",
        "leaf_budget",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return render_per_participant(read_table(spark, data_dir, "conversations"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, boilerplate removal counts and whether it passes the rules."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removal_cols = [
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    ]
    flagged = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return flagged.select("doc_id", *stat_cols, "base_failed", "kept", *removal_cols)


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document duplicate earlier passages, and a digest of the remaining words."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("clean_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
