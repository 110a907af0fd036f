"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.storage.folders import Materializer


def merge_connected_components(
    df: DataFrame, label_col: str, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Replace ``label_col`` values connected by ``edges`` (``one``, ``other``) with one representative per component.

    Each round contracts the graph by relabeling every node to the minimum of itself and its neighbors. The first round
    orders nodes by id, which resolves all stars centered on their smallest node. Later rounds order by a reseeded hash,
    which shortens any chain by a constant factor. High-degree nodes only go through aggregations and joins.
    """
    edges, mappings = materialize(edges), []
    while not edges.isEmpty():
        min_endpoint = F.least(
            *(_priority(endpoint, len(mappings)) for endpoint in ("one", "other"))
        )
        endpoints = edges.select(
            F.explode(F.array("one", "other")).alias("_old"),
            min_endpoint.alias("first"),
        )
        mapping = materialize(
            endpoints.groupBy("_old").agg(F.min("first")["node"].alias("_new"))
        )
        contracted = _relabel(_relabel(edges, "one", mapping), "other", mapping)
        edges = materialize(contracted.where("one != other").distinct())
        mappings.append(mapping)
    if not mappings:
        return df
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _relabel(mapping, "_new", composed_mapping)
    return _relabel(df, label_col, composed_mapping)


def _priority(node_col: str, seed: int) -> Column:
    return F.struct(
        (F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)).alias("key"),
        F.col(node_col).alias("node"),
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(F.col("_old").alias(column), F.col("_new").alias("_name"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_name", column))
        .drop("_name")
    )
