"""Connected components implemented using only DataFrame operations.

Uses the randomised contraction algorithm from Boegeholz, Brand and Todor, "In-database connected
component analysis" (2020). Each iteration shrinks the graph by a constant fraction regardless of
its topology, so the number of iterations is logarithmic and the total work is linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.steps import self_contained
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize


@self_contained
def connected_components(links: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the edges ``(a, b)``, labelled with its ``component``.

    Each component is identified by a representative node. Edges are undirected. Self-loops and
    edges with a null endpoint are ignored.
    """
    links = materialize(_normalize_edges(links))
    contractions = []
    while not links.isEmpty():
        endpoints_df = links.select(
            "a", "b", F.explode(F.array("a", "b")).alias("node")
        )
        representatives_df = materialize(_leaders(endpoints_df, seed=len(contractions)))
        contracted_df = (
            SaltedJoin(endpoints_df, "node", spread_by=["a", "b"])
            .join(representatives_df, "inner")
            .groupBy(F.struct("a", "b"))
            .agg(F.min("component").alias("a"), F.max("component").alias("b"))
        )
        links = materialize(_normalize_edges(contracted_df))
        contractions.append(representatives_df)

    if not contractions:
        return links.toDF("node", "component")
    components_df = contractions.pop()
    for representatives_df in reversed(contractions):
        components_df = (
            SaltedJoin(representatives_df, "component", spread_by=["node"])
            .join(components_df.toDF("component", "merged"))
            .select("node", F.coalesce("merged", "component").alias("component"))
        )
    return components_df


def _normalize_edges(links: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.filter(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _leaders(endpoints_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's representative from itself and its neighbours by minimum seeded hash."""
    return (
        endpoints_df.select("node", F.explode(F.array("a", "b")).alias("near"))
        .groupBy("node")
        .agg(F.min_by("near", F.xxhash64(F.lit(seed), "near")).alias("component"))
    )
