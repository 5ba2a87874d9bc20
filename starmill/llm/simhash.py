"""SimHash near-duplicate detection, using single-wildcard variants of fingerprint segments as blocking keys."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    split,
    struct,
)

from starmill.llm.components import connected_components
from starmill.llm.frames import (
    join_on_key,
    document_key,
    salted_join,
    collect_salt_buckets,
    sort_merge_join,
    unique_column_name,
)
from starmill.llm.tasks import per_text
from starmill.llm.words import LOWER_CASE, TokenizedBatch
from starmill.scratch import stash

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text: a bit is set if it is set in more than half of the XXH64 shingle hashes.

    Shingles are word n-grams with ASCII letters lower-cased, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """
    return per_text(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bits long", text
    )["bits"]


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest doc_id in the document's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null texts and texts
    without words are clustered like any others. All rows are returned, including duplicates. ``component_id``
    is null only if the cluster has no non-null id. ``max_bucket`` tunes the search (see
    ``find_near_duplicate_pairs``) and never changes the result.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, max_bucket
    )
    component_ids = clusters.select(
        "fingerprint", "lanes", col("first.key.part0").alias("component_id")
    )
    return join_on_key(
        docs,
        document_key(),
        salted_join(fingerprints, component_ids, ["fingerprint"], "key").distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster, choosing the smallest id."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, max_bucket)
    key_col = unique_column_name(docs, "key")
    canonical_keys = clusters.where("holds_first").select(
        col("first.key").alias(key_col)
    )
    # Cast the key to the exact stored type so the join and the deduplication share one shuffle of the texts.
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        sort_merge_join(keyed, canonical_keys, key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    When split into ``max_distance // 2 + 1`` segments, two matching fingerprints have a segment that differs in
    at most one bit, so they share a variant of it with one wildcard bit. Fingerprints are joined on these
    variants and their distance is then verified. The same pair may be returned more than once.

    A large cluster of near duplicates can put thousands of fingerprints in one bucket. Buckets larger than
    ``max_bucket`` skip pairwise comparison, and their fingerprints are joined on variants of all 64 bits
    instead. This is also exact, and its cost per fingerprint is independent of the cluster size.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    variants = _explode_segment_variants(fingerprints, max_distance // 2 + 1)
    bucket_cols = ["wildcard", "variant"]
    bucket_sizes = variants.groupBy(*bucket_cols).agg(
        count("*").alias("size"), collect_salt_buckets("fingerprint")
    )
    collisions = stash(
        salted_join(
            variants, bucket_sizes.where(col("size") > 1), bucket_cols, "fingerprint"
        )
    )

    small_buckets = collisions.where(col("size") <= max_bucket).select(
        *bucket_cols, "fingerprint"
    )
    candidates = sort_merge_join(
        small_buckets.toDF(*bucket_cols, "a"),
        small_buckets.toDF(*bucket_cols, "b"),
        bucket_cols,
    ).select("a", "b")

    skewed_fingerprints = (
        collisions.where(col("size") > max_bucket).select("fingerprint").distinct()
    )
    left = _explode_hamming_ball(skewed_fingerprints, max_distance // 2, "a")
    right = _explode_hamming_ball(skewed_fingerprints, (max_distance + 1) // 2, "b")
    candidates = candidates.union(
        sort_merge_join(left, right, "midpoint").select("a", "b")
    )
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    return candidates.where((col("a") < col("b")) & (distance <= max_distance))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each distinct fingerprint's canonical cluster document (``first``)."""
    fingerprints = stash(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    min_doc = F.min(struct(isnull("key.part0").alias("nameless"), "key"))
    distinct_fingerprints = stash(
        fingerprints.groupBy("fingerprint").agg(
            min_doc.alias("own"), collect_salt_buckets("key")
        )
    )
    labels = connected_components(
        find_near_duplicate_pairs(
            distinct_fingerprints, max_distance, max_bucket
        ).distinct()
    )
    members = sort_merge_join(
        labels.withColumnRenamed("node", "fingerprint"),
        distinct_fingerprints.drop("lanes"),
        "fingerprint",
    )
    canonical_docs = members.groupBy("label").agg(
        F.min("own").alias("first"), collect_salt_buckets("fingerprint")
    )
    canonical_by_fingerprint = salted_join(
        members, canonical_docs, ["label"], "fingerprint"
    ).select("fingerprint", "first")
    clusters = sort_merge_join(
        distinct_fingerprints, canonical_by_fingerprint, "fingerprint", "left"
    ).withColumn("first", coalesce("first", "own"))
    return fingerprints, clusters.withColumn("holds_first", col("first") == col("own"))


def _explode_segment_variants(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Emit one row per fingerprint and ``wildcard`` bit, with the other bits of that segment as ``variant``."""
    bit_to_segment = [
        bit * num_segments // FINGERPRINT_BITS for bit in range(FINGERPRINT_BITS)
    ]
    masks = [
        _build_bitmask(
            [
                bit
                for bit in range(FINGERPRINT_BITS)
                if bit_to_segment[bit] == bit_to_segment[wildcard] and bit != wildcard
            ]
        )
        for wildcard in range(FINGERPRINT_BITS)
    ]
    # The input has few files and each row explodes into 64, so repartition first to use all tasks.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    with_masks = repartitioned.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("wildcard", "mask")
    )
    return with_masks.select(
        "fingerprint",
        "wildcard",
        col("fingerprint").bitwiseAND(col("mask")).alias("variant"),
    )


def _explode_hamming_ball(fingerprints: DataFrame, radius: int, name: str) -> DataFrame:
    """Pair each fingerprint, aliased as ``name``, with every ``midpoint`` within Hamming distance ``radius``."""
    flip_masks = [
        _build_bitmask(bits)
        for distance in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), distance)
    ]
    with_masks = fingerprints.select(
        col("fingerprint").alias(name),
        explode(_long_array_literal(flip_masks)).alias("flip"),
    )
    return with_masks.select(name, col(name).bitwiseXOR(col("flip")).alias("midpoint"))


def _build_bitmask(bits) -> int:
    """Return the signed 64-bit integer with only the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _compute_fingerprints(text: pa.Array, shingle_words: int) -> dict:
    words = TokenizedBatch(text, folding=LOWER_CASE)
    full_shingle_starts = words.window_starts(shingle_words)
    short_text_indices = np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_words)
    )
    starts = np.concatenate([full_shingle_starts, words.bounds[short_text_indices]])
    shingles = words.phrases(
        starts,
        np.concatenate(
            [full_shingle_starts + shingle_words, words.bounds[short_text_indices + 1]]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, [SHINGLE_SEED] * len(shingles)),
        "<u8",
        len(shingles),
    )

    # Deriving bit counts from per-text byte histograms is eight times less work than counting bits directly.
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    text_indices = words.text_of[starts]
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(text) * 256).reshape(
            -1, 256
        )
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(text))[:, None]
    )
    return {
        "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    }
