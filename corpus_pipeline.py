"""Pipeline from raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, processes all rows of ``docs`` and preserves the input columns,
regardless of their names; the last stage adds ``shard`` and ``slot``. A stage that modifies the text also
updates ``n_chars``. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when

from starmill.llm.decontamination import Benchmark
from starmill.llm.mixing import sample_mixture
from starmill.llm.quality_rules import apply_quality_rules
from starmill.llm.queries import read_table
from starmill.llm.recipe import NUM_SHARDS, source_to_domain, build_mixture_levels
from starmill.llm.sharding import assign_shards, write_shards
from starmill.llm.simhash import drop_near_duplicates
from starmill.scratch import stash
from starmill.session import build_session

# Fraction of the cleaned corpus's tokens to train on. The remainder leaves headroom for reweighting.
TOKEN_BUDGET_FRACTION = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, and drop texts that are null, short, repetitive or mostly boilerplate."""
    valid_df = apply_quality_rules(_pack_extra_columns(docs, "source")).where("kept")
    return _unpack_extra_columns(
        valid_df.withColumn("text", col("clean_text")), docs.columns
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that contained nothing else. Other rows are unchanged."""
    return _unpack_extra_columns(
        Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(
            _pack_extra_columns(docs)
        ),
        docs.columns,
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the recipe's mixture from texts that contain words, using one epoch to avoid reintroducing duplicates."""
    packed_df = _pack_extra_columns(docs, "lang", "source").withColumn(
        "domain", source_to_domain()
    )
    return _unpack_extra_columns(
        sample_mixture(
            packed_df,
            build_mixture_levels("domain"),
            budget_share=TOKEN_BUDGET_FRACTION,
            max_epochs=1,
        ),
        docs.columns,
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including duplicates, balancing the shards by size in bytes."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs, and pack all columns but ``text`` into the struct ``box`` to avoid name collisions."""
    packed_struct = struct("*").dropFields("text")
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        packed_struct.alias("box"),
        octet_length("text").alias("bytes_before")
    )


def _unpack_extra_columns(packed_df: DataFrame, columns: list[str]) -> DataFrame:
    column_exprs = {name: col("box")[name] for name in columns} | {"text": col("text")}
    if "n_chars" in column_exprs:
        is_shortened = octet_length("text") < col("bytes_before")
        column_exprs["n_chars"] = when(is_shortened, length("text")).otherwise(
            column_exprs["n_chars"]
        )
    return packed_df.select(*(expr.alias(name) for name, expr in column_exprs.items()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data), options.output)
