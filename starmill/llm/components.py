"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from starmill.llm.frames import salted_join, collect_salt_buckets, sort_merge_join
from starmill.llm.words import hash_pairs
from starmill.scratch import stash

EDGES_PER_BLOCK = 1 << 20


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node`` and ``label`` for each endpoint of the edges ``a``-``b``, labelled by a node of its component.

    The graph is contracted until no edges remain. In each iteration, tasks reduce every block of edges to star
    graphs, and each node merges into the lowest-ranked of its star centres. Centres are ranked randomly, as in
    Bögeholz, Brand and Todor (ICDE 2020), so the number of iterations is logarithmic even for long chains.
    """
    contractions = []
    for seed in count():
        edges = stash(edges.where(col("a") != col("b")).select("a", "b"))
        n_blocks = -(-edges.count() // links_per_block)
        to_stars = partial(
            _contract_batches, seed=seed, links_per_block=links_per_block
        )
        stars = stash(
            edges.coalesce(max(n_blocks, 1)).mapInArrow(
                to_stars, "node long, label long, rank long"
            )
        )
        if n_blocks <= 1:
            labels = stars.drop("rank")
            break
        contractions.append(
            stash(stars.groupBy("node").agg(min_by("label", "rank").alias("label")))
        )
        relabeled_edges = _update_labels(
            _update_labels(stars.drop("rank"), contractions[-1]).toDF("label", "node"),
            contractions[-1],
        )
        edges = relabeled_edges.select(
            least("node", "label").alias("a"), greatest("node", "label").alias("b")
        ).distinct()
    for contraction in reversed(contractions):
        labels = stash(_update_labels(contraction, labels))
    return labels


def _update_labels(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Replace each label with that node's label in ``new_labels``, leaving unmatched labels unchanged."""
    label_buckets = labels.groupBy("label").agg(collect_salt_buckets("node"))
    updates = sort_merge_join(
        label_buckets,
        new_labels.select(col("node").alias("label"), col("label").alias("newer")),
        "label",
    )
    joined = salted_join(labels, updates, ["label"], "node", "left")
    return joined.select("node", coalesce("newer", "label").alias("label"))


def _contract_batches(
    batches: Iterator[pa.RecordBatch], seed: int, links_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        while sum(map(len, buffer)) > links_per_block:
            block, *buffer = np.split(np.concatenate(buffer), [links_per_block])
            yield _contract_block(block, seed)
    if buffer:
        yield _contract_block(np.concatenate(buffer), seed)


def _contract_block(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node of its component within this block of edges."""
    endpoints = edges.ravel()
    # The hash is injective, so a rank uniquely identifies a node.
    endpoint_ranks = hash_pairs(endpoints.view(np.uint64), np.array(seed)).view(
        np.int64
    )
    ranks, first_indices, inverse = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    a, b = inverse[::2], inverse[1::2]
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "label": nodes[parent], "rank": ranks[parent]}
    )
