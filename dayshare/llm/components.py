"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayshare.llm.corpus import join_lookup
from dayshare.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (``a``, ``b``), return each ``node`` and its ``component``, the smallest node id reachable from it.

    Each iteration relabels every node with the lowest-hashing node in its neighbourhood, which removes
    at least a quarter of the nodes in expectation, regardless of graph topology. Once at most
    ``links_per_task`` edges remain, union-find resolves them in a single task.
    """
    links = materialize(links.select("a", "b"), "links")
    label_maps = []
    while links.count() > links_per_task:
        label_maps.append(
            materialize(
                _find_min_hash_neighbours(links, seed=len(label_maps)), "contraction"
            )
        )
        links = materialize(_contract_edges(links, label_maps[-1]), "links")
    labels_df = materialize(
        links.groupBy().applyInArrow(_union_find, "node long, label long"), "components"
    )
    if not label_maps:
        return labels_df.withColumnRenamed("label", "component")

    for label_map_df in reversed(label_maps):
        joined_df = join_lookup(
            label_map_df, labels_df.toDF("label", "final"), ["label"]
        )
        labels_df = materialize(
            joined_df.select("node", F.coalesce("final", "label").alias("label")),
            "components",
        )
    component_ids_df = materialize(
        labels_df.groupBy("label").agg(F.min("node").alias("component")), "components"
    )
    return join_lookup(labels_df, component_ids_df, ["label"]).select(
        "node", "component"
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` and ``b`` pairwise and return the updated ``roots``: the smallest member of each element's set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("order"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
    )
    endpoints_df = links.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("lower.id", "lower.order").alias("label")
    )


def _contract_edges(links: DataFrame, label_map_df: DataFrame) -> DataFrame:
    src_relabelled_df = materialize(
        join_lookup(links, label_map_df.toDF("a", "x"), ["a"]), "links"
    )
    relabelled_df = join_lookup(
        src_relabelled_df, label_map_df.toDF("b", "y"), ["b"]
    ).filter("x != y")
    return relabelled_df.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()


def _union_find(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "label": nodes[
                union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
            ],
        }
    )
