"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from dunlake.operators.skew import LookupTable
from dunlake.sources.scratch import truncate_lineage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column, undirected edge list with its connected ``component``.

    Each iteration maps every node to the lowest-hashing of itself and its neighbours, then contracts each group into
    a single node. The graph shrinks by a constant factor each time, so even a path of n nodes takes about log n
    iterations, and the total work is a small multiple of the first. No task ever has to hold a whole component.
    """
    src, dst = (col(name) for name in edge_list.columns)
    directed_edges = [
        struct(a.alias("node"), b.alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    ]
    edges = truncate_lineage(edge_list.select(inline(array(*directed_edges))))

    label_history = []
    for seed in count():
        labels = LookupTable(_assign_min_hash_neighbour(edges, seed), ["node"])
        label_history.append(labels.table)
        edges = truncate_lineage(_contract_edges(edges, labels))
        if edges.isEmpty():
            break

    components = label_history.pop()
    for prev_labels in reversed(label_history):
        joined = LookupTable(
            components.toDF("component", "merged_into"), ["component"]
        ).join(prev_labels, "left")
        components = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def _assign_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        "node", explode(array("node", "neighbour")).alias("choice")
    )
    return candidates.groupBy("node").agg(
        min_by("choice", xxhash64(lit(seed), "choice")).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: LookupTable) -> DataFrame:
    # Each iteration replaces one endpoint with its component label and swaps the endpoints.
    for _ in range(2):
        edges = labels.join(edges).select(
            col("neighbour").alias("node"), col("component").alias("neighbour")
        )
    return edges.filter(col("node") != col("neighbour")).distinct()
