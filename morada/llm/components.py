"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from morada.functions.sql import with_columns, to_named_columns
from morada.operators.joins import attach
from morada.sources.tables import stage

LINKS_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `root`, the smallest node ID in its component.

    Root nodes are omitted from the output. Each iteration contracts every node into its smallest neighbour,
    which at least halves the node count every two iterations. Once the contracted graph has at most
    `LINKS_PER_TASK` edges, a single task runs the remaining iterations in memory.
    """
    contractions = []
    while True:
        edges_df = stage(
            edges_df.where("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges_df.count() <= LINKS_PER_TASK:
            break
        contractions.append(
            _compress_paths(
                edges_df.groupBy(*to_named_columns(node="a")).agg(
                    *to_named_columns(root="min(b)")
                )
            )
        )
        edges_df = with_roots(edges_df, contractions[-1], a="a", b="b")
    roots_df = stage(
        edges_df.coalesce(1).mapInArrow(_finish, "node bigint, root bigint")
    )
    for contraction_df in reversed(contractions):
        roots_df = stage(
            roots_df.unionByName(with_roots(contraction_df, roots_df, root="root"))
        )
    return roots_df


def with_roots(df: DataFrame, roots_df: DataFrame, /, **nodes: str) -> DataFrame:
    """For each `output_col=node_col`, set `output_col` to the node's root, or to the node itself if it has no match."""
    input_cols = df.columns
    for output_col, node_col in nodes.items():
        joined_df = attach(
            df,
            roots_df.selectExpr(f"node AS {node_col}", "root AS _root"),
            [node_col],
            input_cols,
            "left",
        )
        df = with_columns(
            joined_df, **{output_col: f"coalesce(_root, {node_col})"}
        ).drop("_root")
    return df


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, which doubles the distance covered per iteration."""
    parents = stage(parents)
    while True:
        grandparents_df = stage(with_roots(parents, parents, above="root"))
        if grandparents_df.where("above != root").isEmpty():
            return parents
        parents = grandparents_df.selectExpr("node", "above AS root")


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )
