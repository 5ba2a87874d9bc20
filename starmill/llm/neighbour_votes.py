"""Quality classification by similarity-weighted k-nearest neighbours in a latent semantic analysis (LSA) space."""

import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, length, xxhash64

from starmill.llm.frames import with_struct_fields
from starmill.llm.tasks import BroadcastModel, per_text
from starmill.llm.words import (
    TokenizedBatch,
    hash_byte_strings,
    hash_pairs,
    mark_duplicates,
    rolling_reduce,
)

# Number of feature-hashing buckets for words and for word-shape bigrams.
WORD_COLUMNS, FORM_COLUMNS = 1536, 512
NUM_FEATURES = WORD_COLUMNS + FORM_COLUMNS

# Maximum number of cosine similarities a task holds in memory at once.
MAX_SIMILARITIES_PER_BLOCK = 1 << 19

# Similarities within this tolerance are ties, so floating-point summation order does not affect the result.
_TOLERANCE = 1e-9

_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEATED_CHAR_CLASS_PATTERN = re.compile(rb"(?<=a)a+|(?<=AA)A+|(?<=0)0+")


@dataclass(frozen=True)
class KnnModel:
    """An LSA projection, with the L2-normalised ``vectors`` and the ``labels`` of the training texts."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self, docs: DataFrame, neighbours: int = 15, sharpness: float = 8.0
    ) -> DataFrame:
        """Add ``score``: the mean label of the nearest training texts, weighted by cosine ** ``sharpness``.

        The search is exact and uses the full text as its only input. Training texts tied with the last of the
        ``neighbours`` are also included. Null texts and texts without words score 0. Any other text with no
        similar training text gets the mean label, or 0.5 if the training set is empty.
        """
        predict_fn = partial(
            _predict_knn_scores,
            shared=BroadcastModel(docs.sparkSession, self),
            neighbours=neighbours,
            sharpness=sharpness,
        )
        return with_struct_fields(docs, per_text(predict_fn, "score double"))


def fit_knn(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 8192,
    dimensions: int = 48,
) -> KnnModel:
    """Fit a k-NN model, reducing the labelled texts' TF-IDF vectors to ``dimensions`` by truncated SVD.

    ``labels`` has ``doc_id`` and a ``label_col`` from 0 to 1; rows with nulls or out-of-range labels are ignored.
    At most ``max_labelled`` documents are sampled by the hash of their id, which bounds the data collected
    and broadcast. Duplicate ids and identical texts are deduplicated, and their labels averaged.

    Features are words and word-shape bigrams, which encode letter case, digits, punctuation and repetition
    within the text. The model therefore captures writing style as well as topic.
    """
    valid_labels = labels.where(
        isnotnull("doc_id") & col(label_col).cast("double").between(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    featurized = with_struct_fields(
        texts, per_text(_encode_sparse_counts, "terms binary")
    ).where(length("terms") > 0)
    examples = featurized.groupBy("doc_id", "label").agg(F.min("terms").alias("terms"))
    rows = sorted(examples.groupBy("terms").agg(avg("label")).collect())

    matrix = np.zeros((len(rows), NUM_FEATURES), np.float32)
    for row, (terms, _) in zip(matrix, rows, strict=True):
        feature_indices, counts = np.frombuffer(terms, "<i4").reshape(2, -1)
        row[feature_indices] = np.sqrt(counts)
    term_weights = 1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(matrix, axis=0)))
    matrix *= term_weights
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    basis = _randomized_svd(matrix, dimensions)
    vectors = _l2_normalize((matrix @ basis).astype(float))
    return KnnModel(
        term_weights,
        basis.astype(float),
        vectors,
        np.array([row[1] for row in rows], float),
    )


def _randomized_svd(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors, using randomised SVD (Halko, Martinsson and Tropp, 2011)."""
    if not len(matrix):
        return np.zeros((NUM_FEATURES, 0), np.float32)
    subspace = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, dimensions + 16), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(matrix.T @ np.linalg.qr(matrix @ subspace)[0])[0]
    return (
        subspace
        @ np.linalg.svd(matrix @ subspace, full_matrices=False)[2][:dimensions].T
    )


def _count_terms(text: pa.Array) -> np.ndarray:
    words = TokenizedBatch(text)
    word_ids, vocabulary = words.encoded()
    char_classes = b" ".join(vocabulary.to_numpy(zero_copy_only=False)).translate(
        _CHAR_CLASS_TABLE
    )
    shapes = pa.array(
        _REPEATED_CHAR_CLASS_PATTERN.sub(b"", char_classes).split(b" "), pa.binary()
    ).dictionary_encode()
    shape_hashes = hash_byte_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        word_ids
    ]
    word_hashes = hash_byte_strings(vocabulary)[word_ids]

    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    repeat_flags = np.zeros(len(words), np.uint64)
    repeat_flags[trigram_starts] = mark_duplicates(
        hash_pairs(
            rolling_reduce(word_hashes, 3)[trigram_starts],
            words.text_of[trigram_starts],
        )
    )[0]
    repeat_flags[
        bigram_starts[word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]]
    ] = 2
    next_shape_hashes = np.zeros(len(words), np.uint64)
    next_shape_hashes[bigram_starts] = shape_hashes[bigram_starts + 1]
    shape_features = hash_pairs(
        hash_pairs(shape_hashes, next_shape_hashes), repeat_flags
    ) % np.uint64(FORM_COLUMNS) + np.uint64(WORD_COLUMNS)
    flat_indices = (
        np.stack([word_hashes % np.uint64(WORD_COLUMNS), shape_features]).view(np.int64)
        + words.text_of * NUM_FEATURES
    )
    return np.bincount(
        flat_indices.ravel(), minlength=len(text) * NUM_FEATURES
    ).reshape(-1, NUM_FEATURES)


def _encode_sparse_counts(text: pa.Array) -> dict:
    counts = _count_terms(text)
    return {
        "terms": [
            np.append(np.flatnonzero(row), row[row > 0]).astype("<i4").tobytes()
            for row in counts
        ]
    }


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _predict_knn_scores(
    text: pa.Array, shared: BroadcastModel, neighbours: int, sharpness: float
) -> dict:
    model = shared.get()
    counts = _count_terms(text)
    num_labelled = len(model.labels)
    scores = np.full(len(text), model.labels.mean() if num_labelled else 0.5)
    if num_labelled:
        vectors = _l2_normalize(
            np.sqrt(counts) @ (model.term_weights[:, None] * model.basis)
        )
        kth = max(num_labelled - neighbours, 0)
        block_size = max(MAX_SIMILARITIES_PER_BLOCK // num_labelled, 1)
        for start in range(0, len(text), block_size):
            similarities = vectors[start : start + block_size] @ model.vectors.T
            threshold = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - _TOLERANCE,
                _TOLERANCE,
            )
            rows, neighbour_indices = np.divmod(
                np.flatnonzero(similarities >= threshold), num_labelled
            )
            weights = similarities[rows, neighbour_indices] ** sharpness
            total_weight = np.bincount(rows, weights, len(similarities))
            weighted_label_sum = np.bincount(
                rows, weights * model.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                weighted_label_sum,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
    return {"score": np.where(counts.any(axis=1), scores.round(9), 0.0)}
