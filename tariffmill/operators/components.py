"""Connected components by star contraction.

Each iteration combines the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
a node and its smaller neighbours are linked to its minimum neighbour (its parent), or to its grandparent if
it has one. Path lengths halve on every iteration, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tariffmill.operators.hot_keys import skew_join
from tariffmill.storage.scratch import IterationCheckpointer, materialise


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``links_df`` to its ``root``, the minimum node in its component.

    Root nodes have no row of their own in the output.
    """
    src_col, dst_col = links_df.columns
    edges_df = links_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
        lit(True).alias("moved"),
    )
    checkpointer = IterationCheckpointer(links_df.sparkSession)
    with checkpointer.next():
        edges_df = materialise(edges_df.distinct())
    while not edges_df.filter("moved").isEmpty():
        with checkpointer.next():
            edges_df = materialise(_contract_edges(edges_df))
    return edges_df.select("node", "root")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = materialise(
        edges_df.groupBy("node").agg(F.min("root").alias("parent"))
    )
    ancestors_df = materialise(
        skew_join(
            parents_df,
            parents_df.toDF("parent", "grandparent"),
            ["parent"],
            ["node"],
            "left",
        )
    )
    is_non_parent_edge = col("root") != col("parent")
    return (
        skew_join(edges_df, ancestors_df, ["node"], salt=["root"])
        .groupBy(
            when(is_non_parent_edge, col("root")).otherwise(col("node")).alias("node"),
            coalesce("grandparent", "parent").alias("root"),
        )
        .agg(
            bool_or(is_non_parent_edge | col("grandparent").isNotNull()).alias("moved")
        )
    )
