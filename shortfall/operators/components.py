"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shortfall.operators.joins import lookup
from shortfall.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, identified by one of its members.

    ``edges_df`` has columns ``a`` and ``b``. Each iteration merges every node into the node with the
    lowest hash within two hops, then continues on the contracted graph (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). A star contracts
    in one iteration and a path shrinks about threefold, so the iteration count is logarithmic
    in component size. Adjacency lists are never collected.
    """
    contractions = []
    current_edges_df = _symmetrize_edges(edges_df)
    for iteration in count():
        if current_edges_df.isEmpty():
            break
        mapping_df = materialize(_min_two_hop_neighbour(current_edges_df, iteration))
        contractions.append(mapping_df)
        remapped_df = lookup(
            current_edges_df.where("a < b"), mapping_df.toDF("a", "new_a"), ["a"]
        )
        remapped_df = lookup(remapped_df, mapping_df.toDF("b", "new_b"), ["b"])
        current_edges_df = _symmetrize_edges(
            remapped_df.selectExpr("new_a AS a", "new_b AS b")
        )

    # Compose the mappings in reverse order, smallest first, so the largest table is joined only once.
    components_df = (
        contractions.pop()
        if contractions
        else current_edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(contractions):
        joined_df = lookup(
            mapping_df, components_df.toDF("component", "final"), ["component"]
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    bidirectional_df = edges_df.where("a != b").selectExpr(
        "inline(array((a AS a, b AS b), (b AS a, a AS b)))"
    )
    return materialize(bidirectional_df.distinct())


def _min_two_hop_neighbour(edges_df: DataFrame, iteration: int) -> DataFrame:
    def sort_key_sql(node_column: str) -> str:
        return f"(xxhash64({iteration}, {node_column}) AS hash, {node_column} AS node)"

    one_hop_df = edges_df.groupBy("b").agg(
        expr(f"min(least({sort_key_sql('a')}, {sort_key_sql('b')})) AS lowest")
    )
    two_hop_df = (
        lookup(edges_df, one_hop_df, ["b"]).groupBy("a").agg(expr("min(lowest).node"))
    )
    return two_hop_df.toDF("node", "component")
