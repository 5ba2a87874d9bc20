"""License detection: generate candidates with winnowed fingerprints, then verify them with banded alignment."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from starmill.llm.frames import with_struct_fields
from starmill.llm.license_templates import TEMPLATES, LicenseTemplate
from starmill.llm.tasks import BroadcastModel, per_text
from starmill.llm.words import ALPHANUMERIC, LOWER_CASE, TokenizedBatch, rolling_reduce

# Alignment scores for a matching word and for a substitution, insertion or deletion.
MATCH, EDIT = 2, -1

_MATCH_SCHEMA = "license_matches array<struct<license string, coverage double, matched_words int, start long, stop long>>"
_PREFILTER_SHIFT = np.uint64(44)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    gram_words: int = 3,
    winnow_window: int = 3,
    band: int = 12,
) -> DataFrame:
    """Add ``license_matches``, ordered by position, and ``licenses``, the sorted distinct license names.

    Word comparison ignores punctuation and ASCII case. Templates are split into n-grams of ``gram_words`` words,
    and the minimum hash in each window of ``winnow_window`` n-grams is indexed (Schleimer, Wilkerson and Aiken,
    SIGMOD 2003). Every n-gram of the full text is looked up, so any shared passage of ``gram_words +
    winnow_window - 1`` words yields a candidate, which is aligned within ``band`` words of the hits' diagonals.

    Each match has ``license``, ``matched_words``, ``coverage`` (the fraction of template words matched, at least
    ``min_coverage``) and the 0-based character offsets ``start`` and ``stop`` (exclusive). When matches overlap,
    the highest score is kept, with ties broken by higher coverage and then template order. Null and empty
    texts have no matches. Rows are processed independently, so no shuffle is required.
    """
    index = BroadcastModel(
        docs.sparkSession, _TemplateIndex(templates, gram_words, winnow_window)
    )
    matches = per_text(
        partial(_match_licenses, shared=index, min_coverage=min_coverage, band=band),
        _MATCH_SCHEMA,
    )
    return with_struct_fields(docs, matches).withColumn(
        "licenses", array_sort(array_distinct("license_matches.license"))
    )


class Alignment(NamedTuple):
    """A local alignment: its score, a bitmask of matched template words, and its word range in the text."""

    score: int
    matched: int
    start: int
    stop: int


def align(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best Smith-Waterman alignment on diagonals ``low`` to ``high`` (text minus template position)."""
    empty = best = (0, 0, 0, 0)
    prev_row = [empty] * (high - low + 2)
    for template_pos, word in enumerate(template):
        row = [empty] * len(prev_row)
        for text_pos in range(
            max(template_pos + low, 0), min(template_pos + high + 1, len(text))
        ):
            cell = text_pos - template_pos - low
            score, matched, start, stop = max(
                prev_row[cell], prev_row[cell + 1], row[cell - 1]
            )
            if score + EDIT > 0:
                row[cell] = (score + EDIT, matched, start, stop)
            if text[text_pos] == word:
                score, matched, start, _ = prev_row[cell]
                extended = (
                    score + MATCH,
                    matched | 1 << template_pos,
                    start if score else text_pos,
                    text_pos + 1,
                )
                row[cell] = max(row[cell], extended)
                best = max(best, extended)
        prev_row = row
    return Alignment(*best)


class _TemplateIndex:
    """Word hashes of each template, and an inverted index from winnowed fingerprint to (template, position)."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], gram_words: int, winnow_window: int
    ):
        self.gram_words = gram_words
        self.licenses = [template.license for template in templates]
        self.words = [_hash_words(template.text).tolist() for template in templates]
        self.essential = [
            set(_hash_words(template.essential).tolist()) for template in templates
        ]
        self.postings = defaultdict(list)
        for template_idx, words in enumerate(self.words):
            if len(words) < gram_words:
                raise ValueError(
                    f"A template of {self.licenses[template_idx]} has under {gram_words} words"
                )
            ngrams = rolling_reduce(np.array(words, np.uint64), gram_words)
            windows = np.lib.stride_tricks.sliding_window_view(
                ngrams, min(winnow_window, len(ngrams))
            )
            for position in np.unique(
                np.arange(len(windows)) + windows.argmin(axis=1)
            ).tolist():
                self.postings[int(ngrams[position])].append((template_idx, position))
        self.sieve = np.zeros(1 << (64 - int(_PREFILTER_SHIFT)), bool)
        self.sieve[np.array(list(self.postings), np.uint64) >> _PREFILTER_SHIFT] = True

    def candidates(
        self, words: TokenizedBatch, hashes: np.ndarray, band: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row index, template index and diagonal range for each cluster of fingerprint hits."""
        ngrams = rolling_reduce(hashes, self.gram_words)
        starts = np.flatnonzero(self.sieve[(ngrams >> _PREFILTER_SHIFT).view(np.int64)])
        starts = starts[
            words.text_of[starts] == words.text_of[starts + self.gram_words - 1]
        ]
        diagonals = defaultdict(set)
        hits = zip(
            words.text_of[starts].tolist(),
            words.place(starts).tolist(),
            ngrams[starts].tolist(),
            strict=True,
        )
        for row, text_pos, ngram in hits:
            for template_idx, template_pos in self.postings.get(ngram, ()):
                diagonals[row, template_idx].add(text_pos - template_pos)
        for (row, template_idx), hit_diagonals in diagonals.items():
            low = high = min(hit_diagonals)
            for diagonal in sorted(hit_diagonals):
                if diagonal - high > band or diagonal - low >= len(
                    self.words[template_idx]
                ):
                    yield row, template_idx, low - band, high + band
                    low = diagonal
                high = diagonal
            yield row, template_idx, low - band, high + band

    def verify(
        self,
        template_idx: int,
        text: np.ndarray,
        low: int,
        high: int,
        min_coverage: float,
    ) -> Iterator[Alignment]:
        """Yield the alignments in a candidate's band that contain all required words and meet ``min_coverage``."""
        template_words = self.words[template_idx]
        required_words = self.essential[template_idx]
        regions = [(max(low, 0), high + len(template_words))]
        while regions:
            begin, end = regions.pop()
            region = text[begin:end].tolist()
            region_words = set(region)
            if (
                not required_words <= region_words
                or sum(word in region_words for word in template_words)
                / len(template_words)
                < min_coverage
            ):
                continue
            alignment = align(template_words, region, low - begin, high - begin)
            matched_words = [
                word
                for position, word in enumerate(template_words)
                if alignment.matched >> position & 1
            ]
            if matched_words:
                regions += [
                    (begin, begin + alignment.start),
                    (begin + alignment.stop, end),
                ]
                if len(matched_words) / len(
                    template_words
                ) >= min_coverage and required_words <= set(matched_words):
                    yield alignment._replace(
                        start=begin + alignment.start, stop=begin + alignment.stop
                    )


def _hash_words(text: str) -> np.ndarray:
    return TokenizedBatch(pa.array([text]), ALPHANUMERIC, LOWER_CASE).hashes()


def _match_licenses(
    text: pa.Array, shared: BroadcastModel, min_coverage: float, band: int
) -> dict:
    index = shared.get()
    words = TokenizedBatch(text, ALPHANUMERIC, LOWER_CASE)
    hashes = words.hashes()
    verified = []
    for row, template_idx, low, high in index.candidates(words, hashes, band):
        row_start, row_stop = words.bounds[row : row + 2].tolist()
        for alignment in index.verify(
            template_idx, hashes[row_start:row_stop], low, high, min_coverage
        ):
            n_matched = alignment.matched.bit_count()
            sort_key = (
                -alignment.score,
                -n_matched / len(index.words[template_idx]),
                template_idx,
            )
            verified.append(
                (
                    sort_key,
                    row_start + alignment.start,
                    row_start + alignment.stop,
                    template_idx,
                    n_matched,
                )
            )

    covered_mask = np.zeros(len(words), bool)
    selected = []
    for _, start, stop, template_idx, n_matched in sorted(verified):
        if not covered_mask[start:stop].any():
            covered_mask[start:stop] = True
            selected.append((start, stop, template_idx, n_matched))

    matches = [[] for _ in range(len(text))]
    byte_cursors = words.text_starts.tolist()
    for start, stop, template_idx, n_matched in sorted(selected):
        row = words.text_of[start]
        byte_start = words.starts[start]
        byte_stop = words.ends[stop - 1]
        char_offset = (matches[row][-1][-1] if matches[row] else 0) + _count_characters(
            words.data[byte_cursors[row] : byte_start]
        )
        span = (
            char_offset,
            char_offset + _count_characters(words.data[byte_start:byte_stop]),
        )
        matches[row].append(
            (
                index.licenses[template_idx],
                n_matched / len(index.words[template_idx]),
                n_matched,
                *span,
            )
        )
        byte_cursors[row] = byte_stop
    return {"license_matches": matches}


def _count_characters(data: bytes) -> int:
    return len(data.decode(errors="replace"))
