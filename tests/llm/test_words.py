"""Tests for the array utilities shared by the operators, checked against pure-Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.suffix_automaton import SuffixAutomaton
from starmill.llm.words import (
    ALPHANUMERIC,
    LOWER_CASE,
    TokenizedBatch,
    mark_duplicates,
    rolling_reduce,
)
from tests.llm.corpus import split_words

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)
text_batches = st.lists(
    st.none() | st.text("aB é\n\t.\x00\x85😀", max_size=20), max_size=6
)
token_lists = st.lists(st.integers(0, 2), max_size=12)


@hypothesis_settings
@given(text_batches)
def test_token_counts_and_bigrams_match_regex_tokenizer(texts):
    batch = TokenizedBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert batch.counts.tolist() == [len(tokens) for tokens in expected]
    starts = batch.window_starts(2)
    bigrams = [
        " ".join(tokens[i : i + 2]).encode()
        for tokens in expected
        for i in range(len(tokens) - 1)
    ]
    assert batch.phrases(starts, starts + 2) == bigrams


@hypothesis_settings
@given(text_batches)
def test_normalization_strips_punctuation_and_lowercases_ascii(texts):
    batch = TokenizedBatch(pa.array(texts, pa.string()), ALPHANUMERIC, LOWER_CASE)
    joined = " ".join(text or "" for text in texts).replace("B", "b")
    expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", joined)
    assert [word.decode() for word in batch.array().to_pylist()] == expected


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 21))
def test_rolling_hashes_match_only_for_equal_windows(letters, window_size):
    hashes = rolling_reduce(
        TokenizedBatch(pa.array([" ".join(letters)])).hashes(), window_size
    ).tolist()
    windows = [
        tuple(letters[i : i + window_size])
        for i in range(len(letters) - window_size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@hypothesis_settings
@given(token_lists)
def test_mark_duplicates_keeps_one_occurrence_per_value(values):
    is_duplicated, is_redundant = mark_duplicates(np.array(values, np.uint64))
    assert is_duplicated.tolist() == [values.count(value) > 1 for value in values]
    assert sorted(np.array(values)[~is_redundant]) == sorted(set(values))


def test_removing_tokens_preserves_remaining_whitespace():
    batch = TokenizedBatch(pa.array(["a  b\nc d", "e f", "g h"]))
    removal_mask = np.array([0, 1, 0, 1, 1, 1, 0, 0], bool)
    assert batch.without(removal_mask) == [b"a  \nc ", b"", None]
    assert [
        [tuple(span.values()) for span in spans]
        for spans in batch.spans(removal_mask).to_pylist()
    ] == [
        [(1, 2), (3, 4)],
        [(0, 2)],
        [],
    ]


@hypothesis_settings
@given(st.lists(token_lists, max_size=4), token_lists)
def test_automaton_tracks_longest_matching_suffix(sequences, stream):
    automaton = SuffixAutomaton(sequences)
    substrings = {()} | {
        tuple(seq[i:j])
        for seq in sequences
        for j in range(len(seq) + 1)
        for i in range(j)
    }
    stops = range(1, len(stream) + 1)
    expected_lengths = [
        max(stop - i for i in range(stop + 1) if tuple(stream[i:stop]) in substrings)
        for stop in stops
    ]
    assert [length for _, length in automaton.stream(stream)] == expected_lengths
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, sequences))
