"""Connected components: a distributed job over an edge table, and the
in-memory step that tasks use on their own links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups that the links (left[i], right[i]) connect.

    ``labels[x]`` names the group of x by its smallest member; the result does
    so again after the links are taken in.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        labels = parent[labels]


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link a node's neighbours to the least node around it.

    With ``larger`` each node hands its larger neighbours to that least node,
    otherwise its smaller neighbours and itself.  The least node comes from a
    partial aggregate and is joined back, so that a hub's edges stay spread.
    """
    around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = around.join(least, "u")
    moved = linked.where("v > u").select("v", "m") if larger else linked.select("v", "m").union(least.select("u", "m"))
    return moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v: long), where
    component is the smallest node reachable.  Self links and repeats are
    harmless; nodes whose only links are to themselves are left out.

    Alternates large-star and small-star steps until the edges are stars, a
    number of rounds that grows with the logarithm of the node count.  Each
    round is checkpointed.
    """
    state = materialize(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        now = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before or now[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
        state = materialize(_stars(_stars(state, larger=True), larger=False))
