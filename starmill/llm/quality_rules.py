"""Rule-based quality filtering using per-document text statistics and per-host boilerplate line removal."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from starmill.llm.frames import (
    join_on_key,
    document_key,
    salted_join,
    composite_key,
    collect_salt_buckets,
    with_struct_fields,
)
from starmill.llm.tasks import per_text
from starmill.llm.words import (
    LOWER_CASE,
    WHITE_SPACE,
    TokenizedBatch,
    hash_pairs,
    mark_duplicates,
    rolling_reduce,
)
from starmill.scratch import stash

SYMBOLS = b"#*$%&|<>"

_TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_WHITESPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_LINE_NORMALIZATION_TABLE = LOWER_CASE.translate(
    bytes.maketrans(b"123456789", b"000000000")
)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_documents: int = 5,
    max_line_share: float = 0.01,
    min_kept_share: float = 0.25,
) -> DataFrame:
    """Add the columns from ``with_text_statistics`` and ``remove_frequent_lines``, plus three quality flags.

    ``base_failed``: the text has fewer than ``min_words`` words (including null and empty texts), or more than
    ``max_repeat_percent`` of its words are in repeated n-grams. ``depleted``: removing frequent lines leaves
    fewer than ``min_words`` words or less than ``min_kept_share`` of the original words. ``kept``: neither
    flag is set. No rows are dropped.
    """
    cleaned = remove_frequent_lines(
        with_text_statistics(docs), host, max_line_documents, max_line_share
    )
    n_words = col("n_words")
    n_remaining = n_words - col("n_removed_words")
    failure_flags = {
        "base_failed": (n_words < min_words)
        | (100 * col("n_repeat_words") > max_repeat_percent * n_words),
        "depleted": (n_remaining < n_words)
        & ((n_remaining < min_words) | (n_remaining < min_kept_share * n_words)),
    }
    return cleaned.withColumns(failure_flags).withColumn(
        "kept", ~col("base_failed") & ~col("depleted")
    )


def with_text_statistics(docs: DataFrame, repeat_window: int = 5) -> DataFrame:
    """Add counts computed over each full text, all 0 for a null text. Words are split on whitespace.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any n-gram
    of ``repeat_window`` words that occurs more than once in the text).
    """
    return with_struct_fields(
        docs,
        per_text(
            partial(_compute_text_statistics, repeat_window=repeat_window),
            _TEXT_STATS_SCHEMA,
        ),
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 5,
    max_share: float = 0.01,
) -> DataFrame:
    """Add ``removed_lines`` (0-based line numbers), ``n_removed_words`` and ``clean_text`` without those lines.

    A line is removed if it occurs in more than ``max_documents`` documents of its host, and in more than
    ``max_share`` of the host's non-blank documents. Line matching ignores spacing, ASCII case and digit values;
    blank lines are kept. Identical texts count as one document, so copies and duplicate rows do not turn a
    text into boilerplate. Null is treated as a regular host, and a null text stays null.
    """
    hashed_lines = per_text(
        _hash_lines, "lines array<struct<line long, line_no int, words long>>"
    )["lines"]
    doc_lines = stash(
        docs.select(document_key(host).alias("key"), hashed_lines.alias("lines"))
    )
    doc_lines = doc_lines.withColumns(
        {"content": col("key.part1"), "host": composite_key("key.part2")}
    )
    lines = doc_lines.select("key", "host", "content", inline("lines"))

    distinct_text_lines = lines.groupBy("host", "line", "content").agg(
        collect_salt_buckets("key")
    )
    line_counts = distinct_text_lines.groupBy("host", "line").agg(
        count("*").alias("documents"), bit_or("lanes").alias("used")
    )
    candidate_lines = stash(line_counts.where(col("documents") > max_documents))
    host_counts = (
        doc_lines.where(size("lines") > 0)
        .groupBy("host")
        .agg(count_distinct("content").alias("host_documents"))
    )
    hosts = (
        candidate_lines.groupBy("host")
        .agg(collect_salt_buckets("line"))
        .join(host_counts, "host")
    )
    frequent_lines = stash(
        salted_join(candidate_lines, hosts, ["host"], "line")
        .where(col("documents") > max_share * col("host_documents"))
        .select("host", "line", col("used").alias("lanes"))
    )

    removed_lines = array_sort(collect_set(struct("line_no", "words")))
    removals = (
        salted_join(lines, frequent_lines, ["host", "line"], "key")
        .groupBy("key")
        .agg(removed_lines.alias("gone"))
    )
    removals = removals.select(
        "key",
        col("gone.line_no").alias("removed_lines"),
        aggregate("gone.words", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed_words"
        ),
    )
    remaining_lines = _remove_at_indices(split("text", "\n"), col("removed_lines"))
    return join_on_key(docs, document_key(host), removals).withColumns(
        {
            "removed_lines": coalesce("removed_lines", F.array().cast("array<int>")),
            "n_removed_words": zeroifnull("n_removed_words"),
            "clean_text": when(isnull("removed_lines"), col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
        }
    )


def _remove_at_indices(values: Column, indices: Column) -> Column:
    """Remove the elements at ``indices`` from the non-empty array ``values``, in linear time."""

    def select_remaining(array: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), array_size(array) - 1), indices
        )
        return transform(remaining_indices, lambda index: array[index])

    # Bind ``values`` to a lambda argument so it is evaluated once rather than once per element.
    return transform(F.array(values), select_remaining)[0]


def _compute_text_statistics(text: pa.Array, repeat_window: int) -> dict:
    words = TokenizedBatch(text)
    starts = words.window_starts(repeat_window)
    is_repeated, _ = mark_duplicates(
        hash_pairs(
            rolling_reduce(words.hashes(), repeat_window)[starts], words.text_of[starts]
        )
    )
    texts = [doc or b"" for doc in text.to_pylist()]
    lines_per_doc = [
        [line for line in doc.split(b"\n") if line.strip(WHITE_SPACE)] for doc in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [
            len(doc.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for doc in texts
        ],
        "n_symbols": [len(doc) - len(doc.translate(None, SYMBOLS)) for doc in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": words.count(
            words.covered(starts[is_repeated], starts[is_repeated] + repeat_window)
        ),
    }


def _hash_lines(text: pa.Array) -> dict:
    """Return the hash of the normalised words, the line number and the word count of each non-blank line."""
    words = TokenizedBatch(text, folding=_LINE_NORMALIZATION_TABLE)
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_bounds = np.append(0, np.searchsorted(words.starts, newline_offsets))
    non_blank_lines = np.flatnonzero(np.diff(line_bounds))
    line_starts = line_bounds[non_blank_lines]
    word_counts = np.diff(line_bounds)[non_blank_lines]
    positional_hashes = hash_pairs(
        words.hashes(), np.arange(len(words)) - np.repeat(line_starts, word_counts)
    )
    line_numbers = (
        non_blank_lines
        - np.searchsorted(newline_offsets, words.text_starts)[
            words.text_of[line_starts]
        ]
    )
    line_hashes = np.add.reduceat(positional_hashes, line_starts).view(np.int64)
    return {
        "lines": words.per_text(
            line_starts, line=line_hashes, line_no=line_numbers, words=word_counts
        )
    }
