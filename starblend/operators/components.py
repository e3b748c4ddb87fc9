"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.functions.kernels import chunks, lowest_connected
from starblend.operators.joins import lookup
from starblend.sources.scratch import IterationState, materialize

# Number of edges a task holds in memory at a time.
CHUNK_SIZE = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the ``root`` of its component.

    Each iteration gives the nodes pseudorandom priorities and merges each node into the one with
    the lowest value among those it is known to be connected to. This shrinks the graph by a
    constant factor, so even long chains take a logarithmic number of iterations; see Boegeholz,
    Brand and Todor, "In-database connected component analysis" (ICDE 2020). A high-degree node
    contributes only one row per edge chunk to the shuffle.
    """
    edge_state = IterationState(edges.sparkSession, "contracted-edges")
    edges = edge_state.store(_normalize_edges(edges))
    levels = []
    while True:
        # Full chunks contract the most, and a single chunk needs no further iteration.
        num_chunks = max(1, math.ceil(edges.count() / chunk_size))
        local_roots = _find_local_roots(
            edges.coalesce(num_chunks), len(levels), chunk_size
        )
        levels.append(local_roots := materialize(local_roots, "leaders"))
        if num_chunks == 1:
            break
        root_lookups = {end: local_roots.toDF(end, f"{end}_root") for end in ("a", "b")}
        contracted = lookup(edges, root_lookups, row_key=["a", "b"]).select(
            "a_root", "b_root"
        )
        edges = edge_state.store(_normalize_edges(contracted))

    root_state = IterationState(edges.sparkSession, "component-roots")
    roots = levels.pop()
    for local_roots in reversed(levels):
        parent_lookup = {"root": roots.toDF("root", "final_root")}
        joined = lookup(local_roots, parent_lookup, "left", row_key=["node"])
        root = F.coalesce("final_root", "root").alias("root")
        roots = root_state.store(joined.select("node", root))
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    edges = edges.toDF("a", "b").where("a != b")
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_local_roots(edges: DataFrame, level: int, chunk_size: int) -> DataFrame:
    """Find each node's ``root``: the node with the lowest hash reachable within any one chunk."""

    def find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_size):
            nodes = pa.concat_arrays(
                chunk["a"].chunks + chunk["b"].chunks
            ).dictionary_encode()
            codes = nodes.indices.to_numpy().reshape(2, -1)
            hashes = np.empty(len(nodes.dictionary), np.int64)
            hashes[codes] = chunk["a_lot"].to_numpy(), chunk["b_lot"].to_numpy()
            hash_order = np.argsort(hashes)
            ranks = np.argsort(hash_order)
            root_idx = hash_order[lowest_connected(ranks[codes], len(hashes))[ranks]]
            roots = nodes.dictionary.take(root_idx)
            yield pa.record_batch(
                {"node": nodes.dictionary, "lot": hashes[root_idx], "root": roots}
            )

    hash_cols = {f"{end}_lot": F.xxhash64(F.lit(level), end) for end in ("a", "b")}
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.withColumns(hash_cols).mapInArrow(
        find_chunk_roots, f"node {node_type}, lot bigint, root {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("lot", "root"))["root"].alias("root")
    )
