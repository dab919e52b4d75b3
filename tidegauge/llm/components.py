"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.groups import with_group_aggregates
from tidegauge.llm.workspace import SaveFn

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, save: SaveFn, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its component. `links` is an edge list with two id columns.

    Roots themselves have no row. Each iteration hashes the edges into buckets, reduces each bucket to its spanning
    stars, then applies the large-star and small-star steps of Kiveris et al. (2014), until only stars remain. The
    iteration count is logarithmic in component size, and no step collects all of a node's neighbours in one task.
    """
    links = save(links.toDF("node", "root"))
    num_buckets = math.ceil(links.count() / links_per_task)
    while num_buckets:
        bucketed_df = links.withColumn(
            "share", F.pmod(F.xxhash64("node", "root"), F.lit(num_buckets))
        )
        links = save(
            bucketed_df.groupBy("share").applyInArrow(
                _build_spanning_stars, "node long, root long"
            )
        )
        if _is_star_forest(links):
            break
        links = _small_star(save(_large_star(links)))
    return links


def _build_spanning_stars(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(links: DataFrame) -> bool:
    endpoints_df = links.select("node", F.lit(1).alias("as_leaf")).union(
        links.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.max("as_leaf").alias("as_leaf")
    )
    return (
        degrees_df.filter((F.col("links") > 1) & (F.col("as_leaf") == 1)).count() == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = links.toDF("centre", "other").union(links.select("root", "node"))
    neighbours_df = with_group_aggregates(
        bidirectional_df, "centre", "other", least=(F.min, F.least("centre", "other"))
    )
    return (
        neighbours_df.filter(F.col("other") > F.col("centre"))
        .select("other", "least")
        .toDF("node", "root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    neighbours_df = with_group_aggregates(links, "node", "root", least=(F.min, "root"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours_df.select(source_node, "least").toDF("node", "root")
