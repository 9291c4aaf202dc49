"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.joins import lookup_join, force_shuffle_join
from trayline.session import materialize, new_scratch_path, temporary_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, labeled by a representative node.

    ``edges`` has two columns of the same type and is treated as undirected. In each iteration,
    every node picks the node with the lowest hash within two hops as its leader, and nodes with
    the same leader are merged, so a star graph takes one iteration. The hash is reseeded each
    time, so the graph shrinks by a constant factor regardless of topology, and a path of n nodes
    needs about log n iterations (Łącki,
    Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).

    The result is materialized, and intermediate tables are deleted.
    """
    result_path = new_scratch_path(edges.sparkSession, "components")
    with temporary_scratch(edges.sparkSession):
        return materialize(_contract_graph(edges.toDF("node", "other")), result_path)


def _contract_graph(edges: DataFrame) -> DataFrame:
    not_self_loop = F.col("node") != F.col("other")
    edges = materialize(edges.filter(not_self_loop))
    leader_mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        leaders = materialize(_choose_leaders(edges, seed))
        leader_mappings.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "node", leaders), "other", leaders
        )
        edges = materialize(contracted.filter(not_self_loop).distinct())

    # Compose the mappings in reverse order so that only the final join is as large as the graph.
    members = leader_mappings.pop() if leader_mappings else edges
    for mapping in reversed(leader_mappings):
        members = _replace_with_leaders(
            mapping.toDF("member", "node"), "node", members.toDF("node", "leader")
        )
        members = members.select("member", "node")
    return members.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "other")
    ]
    one_hop_min = symmetric_edges.groupBy("other").agg(
        F.min(F.least(*ranked_endpoints)).alias("offer")
    )
    candidates = lookup_join(symmetric_edges, _to_node_lookup(one_hop_min), ["other"])
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup_join(
        df, _to_node_lookup(leaders.withColumnRenamed("node", column)), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def _to_node_lookup(lookup: DataFrame) -> DataFrame:
    """Disable broadcast for string node ids, which take far more memory than file sizes suggest."""
    (_, node_type), *_ = lookup.dtypes
    return force_shuffle_join(lookup) if node_type == "string" else lookup
