"""Detect and remove benchmark contamination in training text, using a suffix automaton of the test items."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from starmill.llm.frames import unique_column_name, with_struct_fields
from starmill.llm.suffix_automaton import SuffixAutomaton
from starmill.llm.tasks import BroadcastModel, flatten_with_row_indices, per_text
from starmill.llm.words import ALPHANUMERIC, LOWER_CASE, TokenizedBatch
from starmill.scratch import stash

_MATCH_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "hit_spans array<struct<start long, stop long>>, clean_text binary"
)
_WORD_CHAR_PATTERN = r"[0-9A-Za-z]|[^\x00-\x7F]"


class Benchmark:
    """Test items (``item_id``, ``text``), indexed for scanning documents.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A word sequence shared by
    a document and an item is a hit if it has at least ``match_words`` words or covers at least the fraction
    ``match_coverage`` of the item. Items without words never match, and null ids are omitted from ``item_ids``.

    Each broadcast automaton holds at most ``automaton_bytes`` of item text, or a single oversized item. Larger
    benchmarks are sharded across several automata, which takes one pass per shard and gives the same result.
    """

    def __init__(
        self,
        items: DataFrame,
        match_words: int = 10,
        match_coverage: float = 1.0,
        automaton_bytes: int = 2 << 20,
    ):
        if match_words < 1 or not 0 < match_coverage <= 1:
            raise ValueError(
                "match_words must be positive, and match_coverage above 0 and at most 1"
            )
        self._parts = [
            BroadcastModel(
                items.sparkSession,
                _BenchmarkIndex(chunk, match_words, Fraction(str(match_coverage))),
            )
            for chunk in _chunk_items(items, automaton_bytes)
        ]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add columns describing the overlap of each row's full text with the benchmark. Null text has no words.

        The columns are ``n_words``, ``n_hit`` (words in hits), ``longest_match`` (length of the longest shared
        sequence that is a hit, else 0), ``item_ids`` (distinct, as sorted strings), ``hit_spans`` (0-based word
        offsets, ``stop`` exclusive) and ``clean_text`` (the text without those spans). No shuffle is required.
        """
        scanned, match_col = self._scanned(docs, col("text"))
        flattened = with_struct_fields(scanned, col(match_col)).drop(match_col)
        return flattened.withColumn(
            "clean_text", coalesce(col("clean_text").cast("string"), "text")
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove all hits from ``text``. Rows without hits, including null and empty texts, are unchanged.

        A cleaned document is dropped if it has no words left, or if joining the remaining text creates a new hit.
        """
        scanned, match_col = self._scanned(docs, col("text"))
        clean_text = col(match_col)["clean_text"].cast("string")
        scanned, rescan_col = self._scanned(scanned, clean_text)
        should_keep = clean_text.isNull() | (
            clean_text.rlike(_WORD_CHAR_PATTERN) & (col(rescan_col)["n_hit"] == 0)
        )
        return (
            scanned.where(should_keep)
            .withColumn("text", coalesce(clean_text, "text"))
            .drop(match_col, rescan_col)
        )

    def _scanned(self, docs: DataFrame, text: Column) -> tuple[DataFrame, str]:
        """Return the documents with a struct column of match results, and the name of that column."""
        match_col = unique_column_name(docs, "findings")
        docs = docs.withColumn(match_col, lit(None).cast(f"struct<{_MATCH_SCHEMA}>"))
        for shard_idx, shard in enumerate(self._parts):
            previous_matches = {
                name: col(match_col)[name]
                for name in ("longest_match", "item_ids", "hit_spans")
            }
            matches = per_text(
                partial(_scan_for_contamination, index=shard),
                _MATCH_SCHEMA,
                text,
                **previous_matches,
            )
            # Materialize between passes so that a task holds only one automaton in memory at a time.
            docs = with_struct_fields(
                stash(docs) if shard_idx else docs, struct(matches.alias(match_col))
            )
        return docs, match_col


class _BenchmarkIndex:
    """Suffix automaton over a shard of items, with marks on the states where a match becomes a hit."""

    def __init__(
        self,
        items: list[tuple[str | None, bytes]],
        match_words: int,
        match_coverage: Fraction,
    ):
        words = TokenizedBatch(
            pa.array([text for _, text in items], pa.binary()), ALPHANUMERIC, LOWER_CASE
        )
        tokens, self.vocabulary = words.encoded()
        sequences = [
            tokens[start:stop].tolist()
            for start, stop in zip(words.bounds[:-1], words.bounds[1:], strict=True)
        ]
        self.automaton = SuffixAutomaton(sequences)

        self.marks: dict[int, dict[int, set]] = {}
        self.shortest = match_words
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            if sequence:
                hit_length = min(match_words, math.ceil(match_coverage * len(sequence)))
                self.shortest = min(self.shortest, hit_length)
                for state in self.automaton.windows(sequence, hit_length):
                    self.marks.setdefault(state, {}).setdefault(hit_length, set()).add(
                        item_id
                    )

        suffix_link = self.automaton.link
        length = self.automaton.length
        self.nearest_mark = [0] * len(suffix_link)
        for state in sorted(range(1, len(suffix_link)), key=length.__getitem__):
            self.nearest_mark[state] = (
                state if state in self.marks else self.nearest_mark[suffix_link[state]]
            )

    def hits(self, tokens: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each hit's end offset, length and marked state, and the length of the longest match ending there."""
        nearest_mark = self.nearest_mark
        suffix_link = self.automaton.link
        for stop, (state, match_length) in enumerate(self.automaton.stream(tokens), 1):
            while state := nearest_mark[state]:
                for hit_length in self.marks[state]:
                    if hit_length <= match_length:
                        yield stop, hit_length, state, match_length
                state = suffix_link[state]


def _chunk_items(
    items: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    texts = items.select(
        col("item_id").cast("string"), col("text").cast("string").cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in texts.where(F.length("text") > 0).toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text)
    yield chunk


def _scan_for_contamination(
    text: pa.Array,
    longest_match: pa.Array,
    item_ids: pa.Array,
    hit_spans: pa.Array,
    index: BroadcastModel,
) -> dict:
    """Scan each text with one automaton and merge its hits with the results of previous passes."""
    shard = index.get()
    words = TokenizedBatch(text, ALPHANUMERIC, LOWER_CASE)
    tokens = pc.fill_null(pc.index_in(words.array(), shard.vocabulary), -1).to_numpy()
    row_indices, spans = flatten_with_row_indices(hit_spans)
    hit_mask = words.covered(
        *(
            words.bounds[row_indices] + spans.field(bound).to_numpy()
            for bound in ("start", "stop")
        )
    )
    max_lengths = pc.fill_null(longest_match, 0).to_pylist()

    # Out-of-vocabulary words reset the automaton, so skip runs between them that are too short to contain a hit.
    starts, stops = words.runs(tokens >= 0)
    long_enough = stops - starts >= shard.shortest
    hit_states = set()
    for start, stop in zip(
        starts[long_enough].tolist(), stops[long_enough].tolist(), strict=True
    ):
        row = words.text_of[start]
        for end, hit_length, state, match_length in shard.hits(
            tokens[start:stop].tolist()
        ):
            hit_mask[start + end - hit_length : start + end] = True
            max_lengths[row] = max(max_lengths[row], match_length)
            hit_states.add((row, state, hit_length))

    matched_ids = [set(previous_ids or ()) for previous_ids in item_ids.to_pylist()]
    for row, state, hit_length in hit_states:
        matched_ids[row] |= shard.marks[state][hit_length]
    return {
        "n_words": words.counts,
        "n_hit": words.count(hit_mask),
        "longest_match": max_lengths,
        "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        "hit_spans": words.spans(hit_mask),
        "clean_text": words.without(hit_mask),
    }
