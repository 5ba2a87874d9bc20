"""Tests for the line-level quality rules and the k-nearest-neighbour quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import neighbour_votes
from starmill.llm.neighbour_votes import fit_knn
from starmill.llm.quality_rules import apply_quality_rules
from starmill.llm.queries import quality_scores
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_data_dir,
    make_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_rows_equal


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    def make_footer(page):
        return f"Page {page}  of the SITE" if page % 2 else f"page {page} of the site\r"

    bodies = {n: generate_text(n, 30) for n in range(30)}
    rows = [(n, f"{bodies[n]}\n\n{make_footer(n)}", None, "a") for n in range(6)]
    rows += [(6, f"{make_footer(6)}\n{generate_text(6, 9)}", None, "a")]
    rows += [
        (n, f"{make_footer(n - 10)}\n{bodies[n]}", None, "b") for n in range(10, 15)
    ]
    rows += [(n, f"{make_footer(1)}\n{bodies[n]}", None, None) for n in range(20, 26)]
    result = collect_by_doc_id(apply_quality_rules(make_df(spark, rows)))
    assert all(
        (result[n].clean_text, result[n].removed_lines) == (f"{bodies[n]}\n", [2])
        for n in range(6)
    )
    assert (result[6].base_failed, result[6].depleted, result[6].n_removed_words) == (
        False,
        True,
        5,
    )
    assert all(result[n].clean_text == result[n].text for n in range(10, 15))
    assert all(result[n].clean_text == bodies[n] for n in range(20, 26))
    assert [doc_id for doc_id, row in result.items() if not row.kept] == [6]


def test_duplicate_documents_and_rows_are_not_boilerplate(spark):
    text = f"{generate_text(1, 20)}\n{generate_text(2, 20)}"
    rows = [(doc_id, text, "en", "a") for doc_id in [*range(40), 1, 1, None]]
    result = apply_quality_rules(make_df(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "kept", "clean_text"),
        [(row[0], True, text) for row in rows],
    )


def test_line_is_removed_only_if_it_exceeds_both_thresholds(spark):
    rows = [
        (n, generate_text(n, 20) + "\nshared line" * (n < 10), "en", "a")
        for n in range(100)
    ]
    docs = make_df(spark, rows)
    for thresholds, expected_count in [((9, 0.09), 10), ((10, 0.09), 0), ((9, 0.1), 0)]:
        result = apply_quality_rules(
            docs, max_line_documents=thresholds[0], max_line_share=thresholds[1]
        )
        assert result.where("n_removed_words > 0").count() == expected_count


def test_cleans_document_with_very_many_boilerplate_lines(spark):
    unique_lines = [generate_text(n, 12) for n in range(8)]
    rows = [(n, f"menu\n{unique_lines[n]}") for n in range(6)] + [
        (6, unique_lines[6] + "\nmenu" * 300_000 + f"\n{unique_lines[7]}\n")
    ]
    cleaned = apply_quality_rules(make_df(spark, rows)).where("doc_id = 6")
    assert_rows_equal(
        cleaned.select("n_removed_words", "clean_text"),
        [(300_000, f"{unique_lines[6]}\n{unique_lines[7]}\n")],
    )


def test_held_out_accuracy(spark, large_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_data, "labels")
    }
    result = collect_by_doc_id(quality_scores(spark, large_data))
    assert len(result) == len(read_table_rows(large_data, "documents"))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out_pairs = [
        (labels[doc_id], row.predicted)
        for doc_id, row in result.items()
        if row.held_out and doc_id in labels
    ]
    recalls = [
        np.mean(
            [
                predicted == label
                for label, predicted in held_out_pairs
                if label == target_class
            ]
        )
        for target_class in (0, 1)
    ]
    assert recalls[0] > 0.7 and recalls[1] > 0.97


def make_quality_corpus():
    """Return documents and labels for a mix of clean text (1) and text corrupted with symbols (0)."""
    texts = [
        (
            generate_text(n, 60, 300)
            if n % 3
            else generate_text(n, 60, 300).upper().replace(" ", "?! ")
        )
        for n in range(90)
    ]
    return list(enumerate(texts)), [(n, int(n % 3 > 0)) for n in range(90)]


def test_scores_depend_only_on_text_and_training_labels(spark, tmp_path_factory):
    docs, labels = make_quality_corpus()
    flipped_labels = [
        (n, 1 - label if zlib.crc32(str(n).encode()) % 4 == 2 else label)
        for n, label in labels
    ]
    modified_docs = [(n, text, "fr", "elsewhere") for n, text in docs] + [
        (1000, docs[1][1])
    ]
    baseline = collect_by_doc_id(
        quality_scores(
            spark, create_data_dir(tmp_path_factory.mktemp("a"), docs, labels=labels)
        )
    )
    result = collect_by_doc_id(
        quality_scores(
            spark,
            create_data_dir(
                tmp_path_factory.mktemp("b"), modified_docs, labels=flipped_labels
            ),
        )
    )
    assert result.pop(1000).score == baseline[1].score and result == baseline
    assert [baseline[n].predicted for n, _ in labels] == [label for _, label in labels]


def test_scores_match_brute_force_cosine_knn(spark):
    docs, labels = make_quality_corpus()
    noisy_labels = [(n, label if n % 7 else 1 - label) for n, label in labels]
    model = fit_knn(
        make_df(spark, docs),
        make_df(spark, noisy_labels, LABELS_SCHEMA),
        max_labelled=50,
        dimensions=8,
    )
    assert model.vectors.shape == (50, 8)
    result = collect_by_doc_id(
        model.score(make_df(spark, docs), neighbours=5, sharpness=2)
    )
    for doc_id, text in docs:
        vector = (
            np.sqrt(neighbour_votes._count_terms(pa.array([text]))[0])
            * model.term_weights
        ) @ model.basis
        nearest = sorted(
            zip(
                model.vectors @ vector / np.linalg.norm(vector),
                model.labels,
                strict=True,
            )
        )[-5:]
        expected = sum(cosine**2 * label for cosine, label in nearest) / sum(
            cosine**2 for cosine, _ in nearest
        )
        assert result[doc_id].score == pytest.approx(expected, abs=1e-8)


def test_scores_edge_case_rows(spark):
    docs = make_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (10, "tied text"),
            (11, "tied text"),
            (12, generate_text(1, 500_000)),
        ],
    )
    unlabelled = collect_by_doc_id(
        fit_knn(
            docs, make_df(spark, [(None, 1), (3, None), (0, 1)], LABELS_SCHEMA)
        ).score(docs)
    )
    assert [unlabelled[n].score for n in (0, 1, 2, 3, 12)] == [0, 0, 0, 0.5, 0.5]
    labels = make_df(spark, [(10, 1), (10, 1), (11, 0), (12, 1)], LABELS_SCHEMA)
    scored = collect_by_doc_id(
        fit_knn(docs.union(docs), labels).score(docs, neighbours=1)
    )
    assert [scored[n].score for n in (0, 10, 11, 12)] == [0, 0.5, 0.5, 1]
