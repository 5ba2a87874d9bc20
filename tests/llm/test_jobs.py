"""Tests across all corpus jobs: SQL equivalence, empty inputs, extra columns and the end-to-end pipeline."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from starmill.llm import queries, sql
from starmill.llm.chat import render_per_participant
from starmill.llm.decontamination import Benchmark
from starmill.llm.licenses import scan_licenses
from starmill.llm.mixing import Level, sample_mixture
from starmill.llm.neighbour_votes import fit_knn
from starmill.llm.quality_rules import apply_quality_rules
from starmill.llm.sharding import assign_shards
from starmill.llm.simhash import near_duplicate_classes
from starmill.llm.substrings import remove_repeated_spans
from starmill.scratch import stash
from tests.llm.corpus import (
    CONVERSATIONS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_data_dir,
    make_df,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal

SQL_EQUIVALENTS = {
    queries.contamination_report: sql.CONTAMINATION,
    queries.quality_rule_report: sql.QUALITY_RULE_VERDICTS,
    queries.repeated_span_report: sql.REPEATED_SPANS,
}
OTHER_JOBS = [
    queries.license_report,
    queries.quality_scores,
    queries.shard_manifest,
    queries.source_mixture,
    queries.near_duplicate_report,
    queries.chat_samples,
    corpus_pipeline.run,
]
OPERATORS = {
    "licenses": scan_licenses,
    "benchmark": lambda docs: Benchmark(
        docs.withColumn("item_id", col("doc_id")).where("doc_id = 1")
    ).scan(docs),
    "neighbours": lambda docs: fit_knn(
        docs, docs.withColumn("quality", col("doc_id") % 2)
    ).score(docs),
    "shards": lambda docs: assign_shards(docs, 3),
    "mixture": lambda docs: sample_mixture(docs, [Level("source")], budget=100),
    "simhash": near_duplicate_classes,
    "rules": apply_quality_rules,
    "spans": remove_repeated_spans,
}
CONFLICTING_COLUMNS = """key _key _found _fields _findings _shared _firsts lane lanes size start stop label terms lines content
    host leaf block box bytes_before domain a.b SCORE Shard slot epoch fingerprint n_words kept clean_text licenses
    part name header body turns participant""".split()


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    passage = generate_text(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"Menu {n % 10}\n{generate_text(10 + n, 3 * n)}\r\n{passage}\n \n \nMENU  7\nMenu {n % 10}"
            for n in range(30)
        ),
        "a|b <c> 100% #1 " * 9,
        generate_text(2, 3000, 6),
    ]
    documents = [
        (n - 5, text, None, ["a", None][n % 2]) for n, text in enumerate(texts)
    ]
    benchmark = [
        (9, passage),
        (10, passage),
        (10, "menu 7"),
        (None, "one"),
        (11, None),
        (12, "!"),
    ]
    return create_data_dir(tmp_path_factory.mktemp("awkward"), documents, benchmark)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
@pytest.mark.parametrize("job", SQL_EQUIVALENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = job(spark, data_dir)
    expected = connection.sql(SQL_EQUIVALENTS[job])
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    "job", [*SQL_EQUIVALENTS, *OTHER_JOBS], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, create_data_dir(tmp_path)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten_without_affecting_results(
    spark, name
):
    docs = make_df(
        spark,
        [(n, generate_text(n % 8, 30) + "\nfooter", "en", "a", 0) for n in range(12)],
    )
    baseline = OPERATORS[name](docs)
    result = OPERATORS[name](with_conflicting_columns(docs))
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in baseline.columns
    ]
    assert sorted(result.columns) == sorted(baseline.columns + passthrough_columns)
    expected = [
        (*row, *["mine"] * len(passthrough_columns)) for row in baseline.collect()
    ]
    assert_rows_equal(
        result.select(
            *baseline.columns, *(f"`{column}`" for column in passthrough_columns)
        ),
        expected,
    )


def test_chat_samples_ignore_extra_columns(spark):
    turns = make_df(
        spark,
        [(1, 0, "ana", "A made-up greeting."), (1, 1, "bo", "A made-up reply.")],
        CONVERSATIONS_SCHEMA,
    )
    assert_rows_equal(
        render_per_participant(with_conflicting_columns(turns)),
        render_per_participant(turns).collect(),
    )


@pytest.mark.parametrize(
    "job", [queries.shard_manifest, queries.chat_samples, queries.source_mixture]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_data, job, capsys):
    job(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_each_stage_handles_injected_cases_and_preserves_schema(spark, tmp_path):
    leaked_text = generate_text(999, 25)
    clean_texts = {n: generate_text(n, 200) for n in range(40)}
    texts = {n: f"{text}\nAll about this site" for n, text in clean_texts.items()}
    texts |= {
        50: texts[3],
        51: texts[4].upper(),
        60: f"{generate_text(60, 90)} {leaked_text} {generate_text(61, 90)}",
        61: leaked_text,
    }
    texts |= {70: "spam " * 50, **dict(enumerate(EDGE_CASE_TEXTS, 80))}
    rows = [
        (n, text, ["en", "de", None][n % 3], "src0", len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = create_data_dir(tmp_path, benchmark=[(1, leaked_text)])
    docs = with_conflicting_columns(make_df(spark, [*rows, rows[0]]))

    stage_outputs, schema = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = stage_outputs[name] = stash(stage(spark, docs, data_dir))
    assert sorted(row.doc_id for row in stage_outputs["quality_rules"].collect()) == [
        0,
        *range(40),
        50,
        51,
        60,
        61,
    ]
    assert sorted(collect_by_doc_id(stage_outputs["near_dedup"])) == [
        *range(40),
        60,
        61,
    ]
    cleaned = collect_by_doc_id(stage_outputs["decontamination"])
    assert {n: row.text for n, row in cleaned.items()} == clean_texts | {
        60: f"{generate_text(60, 90)}  {generate_text(61, 90)}"
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == row.domain == "mine"
        for row in cleaned.values()
    )

    mixed = collect_by_doc_id(stage_outputs["mixing"])
    tokens_by_lang = Counter()
    for row in mixed.values():
        assert row == cleaned[row.doc_id]
        tokens_by_lang[row.lang] += len(split_words(row.text))
    assert tokens_by_lang["en"] > tokens_by_lang["de"] > tokens_by_lang[None] > 0
    assert (
        0
        <= tokens_by_lang.total()
        - corpus_pipeline.TOKEN_BUDGET_FRACTION * (40 * 200 + 180)
        < 200
    )
    sharded = collect_by_doc_id(stage_outputs["sharding"])
    assert sharded.keys() == mixed.keys() and {
        row.shard for row in sharded.values()
    } == set(range(24))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 4),
        ("near_dedup", 6),
        ("decontamination", 12),
        ("mixing", 1),
        ("sharding", 12),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    duplicate_row = (20, generate_text(1, 30), "zz")
    rows = [(n, text, "zz") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1], "zz"),
        (),
    ]
    docs = make_df(spark, [*rows, (30, generate_text(2, 500_000), "en")])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, create_data_dir(tmp_path))
    assert (
        len((result.where("lang = 'en'") if name == "mixing" else result).collect())
        == kept
    )


def test_near_dedup_stage_does_not_broadcast(spark, tmp_path, explain_search, capsys):
    data_dir = create_data_dir(
        tmp_path, [(n, generate_text(n % 3, 30)) for n in range(6)]
    )
    deduplicated = corpus_pipeline.near_dedup(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    assert set(collect_by_doc_id(deduplicated)) == {0, 1, 2}
    deduplicated.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_mixing_stage_does_not_broadcast_sampled_rows(spark, small_data, capsys):
    corpus_pipeline.mixing(
        spark, queries.read_table(spark, small_data, "documents"), small_data
    ).explain()
    joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "block#" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)


def test_pipeline_end_to_end_on_sample_data(spark, small_data):
    result = collect_by_doc_id(corpus_pipeline.run(spark, small_data))
    assert 100 < len(result) == len({row.text for row in result.values()}) < 200
    assert len({(row.shard, row.slot) for row in result.values()}) == len(result)
