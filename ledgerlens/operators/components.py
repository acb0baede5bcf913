"""Connected components, and the entity groups of registry rows built on them.

``connected_components`` works by contraction.  In each pass every task takes
a share of the edges and contracts it to stars by itself.  Once a single task
holds all edges, its stars are the components.  Until then every vertex is
mapped to the first vertex of its closed neighbourhood, and the edges are
carried over to those representatives.  A random order removes a constant
share of the vertices per pass in expectation, so the passes grow with the
logarithm of the graph's size, whatever its shape.  Every pass is written to
the shared checkpoint folder, which keeps the plan short and lets a lost
executor's work be read again.

Registry rows are linked when their trimmed registration numbers are equal,
or when both tax ids (cnpj) are present and equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import trim_key
from ledgerlens.session import ensure_checkpoint_dir

EDGES_PER_TASK = 2_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the edges (a[i], b[i]) and the smallest id each one reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    parent = np.arange(len(ids))
    while len(left):
        low, high = np.minimum(parent[left], parent[right]), np.maximum(parent[left], parent[right])
        apart = low != high
        left, right = left[apart], right[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return ids, ids[parent]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's edges as stars: each of its ids (a) with the smallest id it reaches (b)."""
    ids = roots = np.empty(0, np.int64)
    for batch in batches:
        ids, roots = smallest_reachable(
            np.concatenate([ids, batch["a"].to_numpy()]), np.concatenate([roots, batch["b"].to_numpy()])
        )
    yield pd.DataFrame({"a": ids, "b": roots})


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(id, component) for every id on an edge; component is the smallest id reachable.

    ``edges`` has two long columns, a and b; direction, repeats and loops do
    not matter, and edges with a NULL end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    rest = edges.select("a", "b").where("a is not null and b is not null").checkpoint()
    steps = []
    while True:
        tasks = -(-rest.count() // edges_per_task) or 1
        stars = rest.repartition(tasks).mapInPandas(_contract, "a long, b long").checkpoint()
        if tasks == 1:
            break
        # Stars centre on their smallest id, so id order ends many of them at once; the random order of
        # every third pass is what bounds the number of passes.
        rank = (lambda c, n=len(steps): F.xxhash64(c, F.lit(n))) if len(steps) % 3 == 2 else F.col
        near = stars.union(stars.select("b", "a")).groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("near"))
        own = F.struct(rank("a").alias("rank"), F.col("a").alias("b"))
        step = near.select("a", F.least("near", own)["b"].alias("to")).checkpoint()
        steps.append(step)
        rest = (
            stars.where("a <> b").join(step, "a").select(F.col("to").alias("from"), F.col("b").alias("a"))
            .join(step, "a").select(F.col("from").alias("a"), F.col("to").alias("b")).where("a <> b")
            .distinct().checkpoint()
        )
    labels = stars.select("a", F.col("b").alias("to"))
    for step in reversed(steps):
        onward = labels.select(F.col("a").alias("to"), F.col("to").alias("end"))
        labels = step.join(onward, "to", "left").select("a", F.coalesce("end", "to").alias("to")).checkpoint()
    if not steps:
        return labels.select(F.col("a").alias("id"), F.col("to").alias("component"))
    smallest = labels.groupBy("to").agg(F.min(F.least("a", "to")).alias("component"))
    return labels.join(smallest, "to").select(F.col("a").alias("id"), "component")


def identifier_links(registry: DataFrame) -> DataFrame:
    """(id, ident) pairs: each row's trimmed key and, when present, its tax id."""
    by_key = registry.select("id", F.concat(F.lit("k:"), trim_key("registro_ans")).alias("ident"))
    by_cnpj = registry.filter(F.col("cnpj").isNotNull()).select(
        "id", F.concat(F.lit("c:"), F.col("cnpj")).alias("ident")
    )
    return by_key.unionByName(by_cnpj).filter(F.col("ident").isNotNull()).distinct()


def registry_entity_groups(registry: DataFrame) -> DataFrame:
    """Each registry row with its entity group (smallest id) and the group's size."""
    links = identifier_links(registry)
    first = links.groupBy("ident").agg(F.min("id").alias("b"))
    linked = connected_components(links.join(first, "ident").select(F.col("id").alias("a"), "b"))
    groups = registry.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")


def key_groups(registry: DataFrame) -> DataFrame:
    """(key, group_id): each trimmed registration number and its entity group.

    All rows sharing a trimmed key are linked, so a key belongs to exactly
    one group; the result has one row per key.
    """
    groups = registry_entity_groups(registry)
    keyed = registry.select("id", trim_key("registro_ans").alias("_key"))
    return keyed.join(groups, "id").groupBy("_key").agg(F.min("group_id").alias("group_id"))


def claims_by_group_quarter(claims: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarterly claims summed over the registered insurers of each entity group.

    ``claims`` holds per-key quarterly totals (reg_ans, year, quarter,
    claims, lines).  Keys no registry row has are left out.  The join moves
    one row per key and quarter, never ledger lines.
    """
    mapping = key_groups(registry)
    joined = claims.join(mapping, claims["reg_ans"] == mapping["_key"])
    return joined.groupBy("group_id", "year", "quarter").agg(
        F.sum("claims").alias("claims"),
        F.count_distinct("reg_ans").alias("insurers"),
        F.sum("lines").alias("lines"),
    )
