"""Exact substring deduplication using the compacted De Bruijn graph of the corpus.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last k - 1,
so a text is a walk through the graph. Junctions are nodes where walks merge, branch, start or end. Any walk
that enters the non-branching path between two junctions traverses all of it, so it is enough to find the
first occurrence of each path rather than of each window. Splitting walks at junctions follows Minkin, Pham
and Medvedev (Bioinformatics, 2017).

Edges are shuffled as source positions: the text's join key (``address``), a hash that distinguishes texts with
the same key (``version``), and a span's ``start`` and number of ``edges``. Every join back to the texts uses the
address, so the texts are shuffled once, and a second time only if there are other columns to carry through.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    struct,
    when,
    xxhash64,
)

from starmill.llm.frames import (
    flag_skewed_ids,
    salted_join,
    composite_key,
    collect_salt_buckets,
    unique_column_name,
    with_struct_fields,
)
from starmill.llm.tasks import flatten_with_row_indices, flat_map_texts, per_text
from starmill.llm.words import (
    TokenizedBatch,
    hash_pairs,
    mark_duplicates,
    rolling_reduce,
)

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start long, stop long>>, clean_text binary"

# Hashes are truncated to 48 bits for the shuffle. A seed or node collision only adds a candidate or a split
# point, and a passage hash is only compared with the other passage hashes of the same node.
_SHORT_HASH_MASK = (1 << 48) - 1

# One in this many nodes, selected by hash, is an anchor and always treated as a junction. Near-duplicates then
# split into mostly identical segments, and only one copy of each enters the graph.
_ANCHOR_INTERVAL = 32

# No Spark string can hold this many words, so a start offset and an edge count can be packed into one long.
_MAX_WORDS = 1 << 30

# A text's address is normally its doc_id, which compresses well. If more rows than this share an id, a hash
# of id and text is used instead, so that their positions are not all collected into one oversized row.
_MAX_ROWS_PER_ID = 16


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Words are split
    on whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``removed_spans`` (0-based word positions,
    ``stop`` exclusive) and ``clean_text``, which preserves the whitespace of the remaining text.

    Null texts and texts shorter than the window are unchanged. Null ids sort first. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    key_col, candidates_col, first_spans_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "shared", "firsts")
    )
    address = when(col(key_col), xxhash64("doc_id", "text")).otherwise(
        col("doc_id").cast("long")
    )
    keyed_docs = flag_skewed_ids(docs, key_col, _MAX_ROWS_PER_ID).withColumn(
        key_col, composite_key(address)
    )
    texts = keyed_docs.select("doc_id", "text", col(key_col).alias("key"))
    candidates = _find_candidate_spans(texts, window)
    paths = find_compacted_paths(
        texts,
        _find_first_occurrences(
            _join_spans_to_texts(texts, stretches=candidates), window
        ),
        window,
    )

    docs_with_spans = keyed_docs.join(
        candidates.toDF(key_col, candidates_col), key_col, "left"
    ).join(paths.toDF(key_col, first_spans_col), key_col, "left")
    kernel_inputs = {
        "version": xxhash64("text"),
        "shared": col(candidates_col),
        "firsts": col(first_spans_col),
    }
    result = per_text(
        partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA, **kernel_inputs
    )
    cleaned = with_struct_fields(docs_with_spans, result).drop(
        key_col, candidates_col, first_spans_col
    )
    return cleaned.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def find_compacted_paths(texts: DataFrame, walks: DataFrame, window: int) -> DataFrame:
    """Return the spans where the non-branching paths of ``walks`` first occur, grouped by document ``key``.

    A node is a junction unless all walks through it share the same incoming and outgoing edge. Joining
    the junctions back to the node visits gives the positions at which to split the walks into paths.
    """
    schema = "node long, passage long, address long, version long, step long"
    visits = flat_map_texts(
        _join_spans_to_texts(texts, stretches=walks),
        partial(_extract_node_visits, window=window),
        schema,
    )
    is_junction = F.min("passage") != F.max("passage")
    junctions = (
        visits.groupBy("node")
        .agg(is_junction.alias("branches"), collect_salt_buckets("version"))
        .where("branches")
    )
    split_points = _collect_positions_by_document(
        salted_join(visits, junctions, ["node"], "version", "left_semi"), "step"
    )
    return _find_first_occurrences(
        _join_spans_to_texts(texts, stretches=walks, cuts=split_points), window
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's spans of potentially duplicated edges. All other edges are unique.

    Identical windows have the same minimizer, and runs of adjacent windows share one. There are about a
    seventh as many minimizers as edges, so counting them prunes most edges before they are shuffled.
    """
    # Seeds are deduplicated within each batch, so a retried task must read its texts in the same order.
    sorted_texts = texts.select(
        col("key.part0").alias("address"), "text"
    ).sortWithinPartitions("address", "text")
    seeds = flat_map_texts(
        sorted_texts,
        partial(_extract_minimizer_seeds, window=window),
        "seed long, address long, packed long, known boolean",
    )
    seeds_with_counts = seeds.withColumn(
        "uses", count("*").over(Window.partitionBy("seed"))
    )
    candidates = seeds_with_counts.where("known OR uses > 1").selectExpr(
        "address",
        "bigint(NULL) AS version",
        f"packed % {_MAX_WORDS} AS start",
        f"packed div {_MAX_WORDS} AS edges",
    )
    return _collect_positions_by_document(candidates, "start", "edges")


def _find_first_occurrences(texts_with_spans: DataFrame, window: int) -> DataFrame:
    """Split the spans into segments and return the first occurrence of each, grouped by document.

    The earlier hashes only select candidates and split points. Segment equality is verified here, by
    reading the words at each segment's position and comparing their 128-bit cryptographic digests.
    """
    schema = (
        "digest binary, doc_id long, version long, start long, edges long, address long"
    )
    segments = flat_map_texts(
        texts_with_spans, partial(_split_into_segments, window=window), schema
    )
    first_occurrences = segments.groupBy("digest").agg(
        F.min(struct(*segments.drop("digest").columns)).alias("first")
    )
    return _collect_positions_by_document(
        first_occurrences.select("first.*"), "start", "edges"
    )


def _collect_positions_by_document(df: DataFrame, *columns: str) -> DataFrame:
    """Collect the distinct positions in each document. Their number is bounded by its word count."""
    return df.groupBy(composite_key("address").alias("key")).agg(
        collect_set(struct("version", *columns))
    )


def _join_spans_to_texts(
    texts: DataFrame, stretches: DataFrame, cuts: DataFrame | None = None
) -> DataFrame:
    """Inner join texts to their spans (``stretches``) and left join any split points (``cuts``)."""
    joined = texts.join(stretches.toDF("key", "stretches"), "key")
    if cuts is not None:
        joined = joined.join(cuts.toDF("key", "cuts"), "key", "left")
    source_columns = {
        "doc_id": col("doc_id").cast("long"),
        "version": xxhash64("text"),
        "address": col("key.part0"),
    }
    return joined.withColumns(source_columns).drop("key")


def _extract_minimizer_seeds(address: pa.Array, text: pa.Array, window: int) -> dict:
    words = TokenizedBatch(text)
    seed_length = max(1, 2 * window // 5)
    edges = words.window_starts(window)
    ngram_hashes = rolling_reduce(words.hashes(), seed_length)
    minimizers = rolling_reduce(ngram_hashes, window - seed_length + 1, np.minimum)[
        edges
    ]
    # A span also ends when its minimizer leaves the window, so it never contains two identical windows.
    is_span_end = (
        (np.diff(edges) > 1)
        | (minimizers[1:] != minimizers[:-1])
        | (ngram_hashes[edges] == minimizers)[:-1]
    )
    start_indices = np.flatnonzero(np.append(True, is_span_end)[: len(edges)])
    starts = edges[start_indices]
    lengths = np.diff(start_indices, append=len(edges))
    seeds = minimizers[start_indices]
    is_repeated, is_redundant = mark_duplicates(seeds)
    # Emit each seed once per batch. Its other occurrences are known duplicates, so their spans are merged and
    # need no seed. Their position is used as a placeholder seed to avoid creating a hot key.
    known_starts, known_stops = words.runs(
        words.covered(starts[is_redundant], (starts + lengths)[is_redundant])
    )
    starts = np.append(starts[~is_redundant], known_starts)
    lengths = np.append(lengths[~is_redundant], known_stops - known_starts)
    return {
        "seed": np.append(
            seeds[~is_redundant].view(np.int64) & _SHORT_HASH_MASK, known_starts
        ),
        "address": address.take(words.text_of[starts]),
        "packed": words.place(starts) + lengths * _MAX_WORDS,
        "known": np.append(
            is_repeated[~is_redundant], np.ones(len(known_starts), bool)
        ),
    }


def _filter_positions_by_version(
    positions: pa.Array, version: pa.Array
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the row indices and positions that match their row's ``version``. A null version matches any text."""
    row_indices, flat_positions = flatten_with_row_indices(positions)
    matches_version = pc.fill_null(
        pc.equal(flat_positions.field("version"), version.take(row_indices)), True
    )
    return row_indices[
        matches_version.to_numpy(zero_copy_only=False)
    ], flat_positions.filter(matches_version)


def _mark_edge_starts(
    words: TokenizedBatch, version: pa.Array, stretches: pa.Array, window: int
) -> np.ndarray:
    """Return a mask of the first word of each edge in the spans, clipped to the bounds of each text."""
    row_indices, spans = _filter_positions_by_version(stretches, version)
    starts = spans.field("start").to_numpy()
    lengths = spans.field("edges").to_numpy()
    text_offsets = words.bounds[row_indices]
    edge_counts = np.maximum(words.counts[row_indices] - window + 1, 0)
    return words.covered(
        text_offsets + np.minimum(starts, edge_counts),
        text_offsets + np.minimum(starts + lengths, edge_counts),
    )


def _compute_node_keys(
    words: TokenizedBatch, word_hashes: np.ndarray, window: int
) -> np.ndarray:
    """Return a key for the node starting at each word: its 48-bit hash, with the text index in the high bits."""
    node_hashes = (
        rolling_reduce(word_hashes, window - 1).view(np.int64) & _SHORT_HASH_MASK
    )
    return node_hashes + words.text_of[: len(node_hashes)] * (_SHORT_HASH_MASK + 1)


def _extract_node_visits(
    text: pa.Array, stretches: pa.Array, window: int, **source: pa.Array
) -> dict:
    """Return each text's distinct visits to non-anchor nodes, with one word position (``step``) for each.

    ``passage`` is a hash of the visit's incoming and outgoing edges.
    """
    words = TokenizedBatch(text)
    word_hashes = words.hashes()
    is_edge_start = _mark_edge_starts(words, source["version"], stretches, window)
    node_keys = _compute_node_keys(words, word_hashes, window)
    edges = np.flatnonzero(is_edge_start)
    visit_indices = np.flatnonzero(is_edge_start | np.roll(is_edge_start, 1))
    visit_indices = visit_indices[node_keys[visit_indices] % _ANCHOR_INTERVAL > 0]
    incoming, outgoing = np.zeros((2, len(words)), np.uint64)
    incoming[edges + 1] = outgoing[edges] = rolling_reduce(word_hashes, window)[edges]
    edge_pair_hashes = hash_pairs(incoming[visit_indices], outgoing[visit_indices])
    distinct_mask = ~mark_duplicates(
        hash_pairs(edge_pair_hashes, words.text_of[visit_indices])
    )[1]
    visit_indices, text_indices = (
        visit_indices[distinct_mask],
        words.text_of[visit_indices[distinct_mask]],
    )
    return {
        "node": node_keys[visit_indices] & _SHORT_HASH_MASK,
        "passage": edge_pair_hashes[distinct_mask].view(np.int64) & _SHORT_HASH_MASK,
        "address": source["address"].take(text_indices),
        "version": source["version"].take(text_indices),
        "step": words.place(visit_indices),
    }


def _split_into_segments(
    text: pa.Array,
    stretches: pa.Array,
    window: int,
    cuts: pa.Array | None = None,
    **source: pa.Array,
) -> dict:
    """Split the spans at anchors and at every occurrence in the text of a node located at one of ``cuts``."""
    words = TokenizedBatch(text)
    version = source["version"]
    node_keys = _compute_node_keys(words, words.hashes(), window)
    edges = np.flatnonzero(_mark_edge_starts(words, version, stretches, window))
    is_segment_start = (np.diff(edges, prepend=-2) > 1) | (
        node_keys[edges] % _ANCHOR_INTERVAL == 0
    )
    if cuts is not None:
        row_indices, split_points = _filter_positions_by_version(cuts, version)
        junctions = pa.array(
            node_keys[words.bounds[row_indices] + split_points.field("step").to_numpy()]
        )
        is_segment_start |= pc.is_in(pa.array(node_keys[edges]), junctions).to_numpy(
            zero_copy_only=False
        )
    starts = edges[is_segment_start]
    lengths = np.diff(np.flatnonzero(is_segment_start), append=len(edges))
    phrases = words.phrases(starts, starts + lengths + window - 1)
    text_indices = words.text_of[starts]
    # Deduplicate within each text: only its first copy can be first overall, and repetitive texts have many copies.
    first_index_by_segment = {}
    for index, segment_key in enumerate(
        zip(text_indices.tolist(), phrases, strict=True)
    ):
        first_index_by_segment.setdefault(segment_key, index)
    first_indices = np.fromiter(first_index_by_segment.values(), np.int64)
    return {
        "digest": [
            hashlib.blake2b(phrase, digest_size=16).digest()
            for _, phrase in first_index_by_segment
        ],
        **{
            name: column.take(text_indices[first_indices])
            for name, column in source.items()
        },
        "start": words.place(starts[first_indices]),
        "edges": lengths[first_indices],
    }


def _remove_duplicate_spans(
    text: pa.Array, version: pa.Array, shared: pa.Array, firsts: pa.Array, window: int
) -> dict:
    words = TokenizedBatch(text)
    duplicate_starts = np.flatnonzero(
        _mark_edge_starts(words, version, shared, window)
        & ~_mark_edge_starts(words, version, firsts, window)
    )
    removal_mask = words.covered(duplicate_starts, duplicate_starts + window)
    return {
        "n_words": words.counts,
        "n_removed": words.count(removal_mask),
        "removed_spans": words.spans(removal_mask),
        "clean_text": words.without(removal_mask),
    }
