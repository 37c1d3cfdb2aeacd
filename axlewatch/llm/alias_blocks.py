"""Propagate blocked status across the connected components of a URL alias graph.

Components are found with the randomised contraction of Bögeholz, Brand and Todor, "In-database
Connected Component Analysis" (2020). Each round maps every address to a representative: the node
with the lowest hash among itself and its neighbours. This shrinks any component, even a redirect
chain, by a roughly constant factor, so the number of rounds is logarithmic in component size.
Blocked status is propagated to representatives until each component is a single node, and then
back to all of its addresses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from axlewatch.sources.scratch import staged


def propagate_blocked_status(edges_df: DataFrame, blocked_df: DataFrame) -> DataFrame:
    """Return each ``address`` that is blocked or connected to a blocked one by edges ``(a, b)``.

    ``blocked_alias`` is the smallest blocked address in the same connected component.
    """
    labels_df = staged(
        blocked_df.selectExpr("address", "address AS blocked_alias"), "url-blocks"
    )
    if labels_df.isEmpty():
        return labels_df
    edges_df = staged(edges_df, "url-links")
    round_mappings = []
    while not edges_df.isEmpty():
        mapping_df = staged(
            _choose_representatives(edges_df, seed=len(round_mappings)), "url-heads"
        )
        round_mappings.append(mapping_df)
        edges_df = staged(_contract_edges(edges_df, mapping_df), "url-links")
        labels_df = staged(
            _propagate_to_representatives(labels_df, mapping_df), "url-blocks"
        )
    for mapping_df in reversed(round_mappings):
        labels_df = staged(_propagate_to_members(labels_df, mapping_df), "url-blocks")
    return labels_df


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``address`` with an edge to its representative (``head``) for the next round."""
    ranked = (
        struct(xxhash64(lit(seed), node), col(node).alias("head")) for node in "ab"
    )
    return (
        edges_df.select(
            explode(array("a", "b")).alias("address"), least(*ranked).alias("first")
        )
        .groupBy("address")
        .agg(F.min("first")["head"].alias("head"))
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(mapping_df.toDF("a", "head_a"), "a")
        .join(mapping_df.toDF("b", "head_b"), "b")
        .filter("head_a != head_b")
        .selectExpr("least(head_a, head_b) AS a", "greatest(head_a, head_b) AS b")
        .distinct()
    )


def _propagate_to_representatives(
    labels_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    return (
        labels_df.join(mapping_df, "address", "left")
        .groupBy(coalesce("head", "address").alias("address"))
        .agg(F.min("blocked_alias").alias("blocked_alias"))
    )


def _propagate_to_members(labels_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    members_df = mapping_df.join(labels_df.toDF("head", "blocked_alias"), "head").drop(
        "head"
    )
    return members_df.unionByName(labels_df.join(mapping_df, "address", "left_anti"))
