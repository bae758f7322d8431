"""Connected components, for grouping transitively linked records.

The algorithm alternates the small-star and large-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which shorten paths geometrically and never add edges.
Each step aggregates and joins back, so no task needs all the edges of a high-degree node. Between
rounds, each task merges components within its own partition, purely to reduce the iteration count.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import lookup
from lakeprep.sources.scratch import materialize, reusable, working_tables

# Maximum Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
MAX_BATCHES_IN_MEMORY = 200

Batches = Iterator[pa.RecordBatch]


def roots_by_shared_key(node_keys_df: DataFrame) -> DataFrame:
    """Like :func:`component_roots`, for ``node`` and ``key`` rows connected by shared keys.

    Nodes that share a key are linked to the smallest of them rather than pairwise, so a key shared
    by n nodes produces O(n) edges. Null keys are ignored.
    """
    node_keys_df = reusable(node_keys_df.select("node", "key").dropna())
    roots_df = node_keys_df.groupBy("key").agg(
        F.min("node").alias("root"), F.count("*").alias("nodes")
    )
    joined_df = lookup(node_keys_df, roots_df.filter("nodes > 1"), ["key"])
    return component_roots(joined_df.filter("node > root").select("node", "root"))


def component_roots(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves get no row. Each iteration deletes the previous iteration's working tables.
    """
    src, dst = df.columns
    edges_df = df.select(F.greatest(src, dst), F.least(src, dst)).toDF("node", "root")
    edges_df = edges_df.filter("node > root")
    with ExitStack() as cleanup_stack:
        while True:
            with cleanup_stack.pop_all():
                checkpoint = cleanup_stack.enter_context(
                    working_tables(df.sparkSession)
                )
                edges_df = checkpoint(
                    edges_df.distinct().mapInArrow(
                        _make_partition_merger(), edges_df.schema
                    )
                )
            if _is_star_forest(edges_df):
                return materialize(edges_df)
            edges_df = _large_star(checkpoint(_small_star(edges_df)))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, has_root)"
    )
    status_df = endpoints_df.groupBy("end").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS is_unsettled")
    )
    return status_df.filter("is_unsettled").isEmpty()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node, and all its other roots, to the smallest of its roots."""
    joined_df = lookup(edges_df, _smallest_roots(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's own smallest root."""
    joined_df = lookup(
        edges_df, _smallest_roots(edges_df).toDF("root", "smallest"), ["root"]
    )
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _smallest_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _make_partition_merger() -> Callable[[Batches], Batches]:
    """Return the local union-find step as a closure, so executors do not need this package."""

    def merge_local_components(batches: Batches) -> Batches:
        for batch_group in batched(batches, MAX_BATCHES_IN_MEMORY):
            edges = pa.Table.from_batches(batch_group)
            nodes = (
                pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
                .unique()
                .sort()
            )
            endpoints = np.array(
                [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
            )
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
            star_edges = [nodes.take(non_roots), nodes.take(parent[non_roots])]
            yield pa.RecordBatch.from_arrays(star_edges, schema=edges.schema)

    return merge_local_components
