"""Connected components of a graph given as an edge list.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). In each iteration, every node merges into the node with the lowest hash within two hops.
A star contracts in one iteration and a path shrinks by a constant factor, so the number of iterations grows with
the logarithm of a component's size rather than with its diameter. No task materializes a node's adjacency list.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.operators.lookup import lookup_join
from gameshelf.sources.scratch import scratch_table, snapshot
from gameshelf.sources.sizes import rename_preserving_size, get_table_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that is connected to another in a two-column edge list.

    The label is one of the component's nodes and is deterministic across runs.
    """
    edges = _dedupe_edges(edges.toDF("a", "b"))
    mappings = []
    for seed in count():
        if not get_table_size(edges).rows:
            break
        mapping = _find_contraction_targets(edges, seed)
        mappings.append(mapping)
        contracted = edges
        for side in ("a", "b"):
            contracted = lookup_join(
                contracted,
                rename_preserving_size(mapping, side, "target"),
                [side],
                key_counts=edges.groupBy(side).count(),
            )
            contracted = contracted.drop(side).withColumnRenamed("target", side)
        edges = _dedupe_edges(contracted)

    # Compose the mappings starting from the smallest graph, so the full set of nodes is joined only once.
    labels = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, rename_preserving_size(labels, "target", "label"), ["target"]
        )
        labels = snapshot(
            joined.select("node", F.coalesce("label", "target").alias("target"))
        )
    return rename_preserving_size(labels, "node", "component")


def _dedupe_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return scratch_table(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` node with the lowest hash within two hops."""

    def select_min_hash_target(candidates: DataFrame) -> DataFrame:
        priority = F.struct(F.xxhash64(F.lit(seed), "target"), "target")
        return snapshot(
            candidates.groupBy("node").agg(F.min(priority)["target"].alias("target"))
        )

    def make_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("target"))

    directed_edges = edges.select(
        F.inline(F.array(make_edge("a", "b"), make_edge("b", "a")))
    )
    one_hop_targets = select_min_hash_target(
        directed_edges.select(
            "node", F.explode(F.array("node", "target")).alias("target")
        )
    )
    return select_min_hash_target(
        lookup_join(
            directed_edges.toDF("node", "via"),
            rename_preserving_size(one_hop_targets, "via", "target"),
            ["via"],
        )
    )
