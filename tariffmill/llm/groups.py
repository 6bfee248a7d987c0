"""Skew-tolerant helpers for duplicate groups, where a single group may contain a large share of all rows."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def member_salt(df: DataFrame, member: Column | str) -> Column:
    """Return a salt that hashes a group's members into as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(member), lit(get_shuffle_partitions(df))).cast("int")


def aggregate_salted_groups(
    df: DataFrame, group_key: str, member: str, pick: Callable[[str], Column] = F.min
) -> DataFrame:
    """Return one row per ``group_key`` and salt (``lane``), with the whole group's ``members`` count and ``leader``.

    The leader is the member selected by the ``pick`` aggregate. Only one pre-aggregated row per salt reaches the
    group-level window, and joining the result back on group key and salt spreads even the largest group over all tasks.
    """
    group_window = Window.partitionBy(group_key)
    return (
        df.groupBy(group_key, "lane")
        .agg(count("*").alias("members"), pick(member).alias("leader"))
        .withColumns(
            {
                "members": F.sum("members").over(group_window),
                "leader": pick("leader").over(group_window),
            }
        )
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find forest, where ``roots`` maps each node to the lowest node in its component.

    This lets a task emit one edge per node, to its root, regardless of how many pairs it found.
    """
    while True:
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return roots
        src = src[is_disjoint]
        dst = dst[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
