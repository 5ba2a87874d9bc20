"""The words of a batch of texts as flat NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Alphabets say for each byte value whether it belongs to a word. All non-ASCII characters do.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

LOWER_CASE = bytes(range(256)).lower()

# Odd multipliers from SplitMix64.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedBatch:
    """UTF-8 ``texts`` cut into runs of ``alphabet`` bytes, after translating bytes by ``folding``.

    Words are numbered through the whole batch: text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``.
    A null text has none.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_SPACE, folding: bytes | None = None
    ):
        self.data, self.text_starts = _concat_with_terminator(
            pc.fill_null(texts.cast(pa.large_binary()), b""), b"\n"
        )
        folded = self.data.translate(folding) if folding else self.data
        inside = np.frombuffer(self.data.translate(alphabet), bool)
        edges = np.append(np.flatnonzero(np.diff(inside, prepend=False)), len(inside))
        self.starts, self.ends = edges[:-1:2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(folded)]
        self._words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.Array:
        """Every word, folded."""
        return self._words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's place among the batch's distinct words, and those words."""
        encoded = self.array().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        places, distinct = self.encoded()
        return hash_byte_strings(distinct)[places]

    def place(self, words: np.ndarray) -> np.ndarray:
        """The positions of these words in their own texts."""
        return words - self.bounds[self.text_of[words]]

    def window_starts(self, length: int) -> np.ndarray:
        """The words at which ``length`` consecutive words of one text begin."""
        last = self.text_of[length - 1 :]
        return np.flatnonzero(self.text_of[: len(last)] == last)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The words of each range, joined by single spaces."""
        joined, offsets = _concat_with_terminator(self.array(), b" ")
        return [
            joined[a:b]
            for a, b in zip(
                offsets[starts].tolist(), (offsets[stops] - 1).tolist(), strict=True
            )
        ]

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each word, whether it lies in any of the ranges."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def runs(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and stops of the longest ranges of marked words within one text."""
        words = np.flatnonzero(marked)
        if not len(words):
            return words, words
        apart = (np.diff(words) > 1) | (np.diff(self.text_of[words]) > 0)
        return words[np.append(True, apart)], words[np.append(apart, True)] + 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """The number of marked words in each text."""
        return np.bincount(self.text_of[marked], minlength=len(self.counts))

    def per_text(self, words: np.ndarray, /, **fields) -> pa.Array:
        """One list of structs per text, from ``fields`` that run parallel to the ascending ``words``."""
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(words, self.bounds).astype(np.int32), structs
        )

    def spans(self, marked: np.ndarray) -> pa.Array:
        """Each text's runs of marked words, as ``start`` and ``stop`` positions."""
        starts, stops = self.runs(marked)
        return self.per_text(
            starts, start=self.place(starts), stop=self.place(starts) + stops - starts
        )

    def without(self, marked: np.ndarray) -> list[bytes | None]:
        """Each text with its runs of marked words cut out, or None if it has no such word."""
        starts, stops = self.runs(marked)
        edges = {}
        for text, begin, end in zip(
            self.text_of[starts], self.starts[starts], self.ends[stops - 1], strict=True
        ):
            edges.setdefault(text, [self.text_starts[text]]).extend((begin, end))
        texts = [None] * len(self.counts)
        for text, kept in edges.items():
            kept.append(self.text_starts[text + 1] - 1)
            texts[text] = b"".join(
                self.data[a:b] for a, b in zip(kept[::2], kept[1::2], strict=True)
            )
        return texts


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair. ``left`` holds hashes, ``right`` any integers."""
    mixed = left * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed += right.astype(np.uint64, copy=False)
    mixed *= _SPREAD
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_reduce(values: np.ndarray, length: int, combine=hash_pairs) -> np.ndarray:
    """Combine every ``length`` consecutive values, by doubling windows that may overlap."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks for all values that occur more than once, and for all but one of each such value."""
    order = np.argsort(values)
    same = np.flatnonzero(np.diff(values[order]) == 0)
    surplus = np.zeros(len(values), bool)
    surplus[order[same + 1]] = True
    repeated = surplus.copy()
    repeated[order[same]] = True
    return repeated, surplus


def _concat_with_terminator(values: pa.Array, end: bytes) -> tuple[bytes, np.ndarray]:
    """All values in a row, each followed by ``end``, and the offsets at which they begin."""
    joined = pc.binary_join_element_wise(
        values, pa.scalar(b"", values.type), pa.scalar(end, values.type)
    )
    if not len(joined):
        return b"", np.zeros(1, np.int64)
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return joined.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets
