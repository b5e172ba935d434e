"""Totals over everyone below a node of a hierarchy, however deep it is.

Each row names its node's parent. Rather than listing every pair of a node and
someone below it, which grows with depth, the work doubles its reach: after round
``n`` a node has the totals of all nodes less than ``2**n`` levels below it and knows its
ancestor ``2**n`` levels above. A chain of a million levels takes 20 rounds over the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import left_join_nulls_aside

Stage = Callable[[DataFrame, str], DataFrame]


def find_circles(links: DataFrame, stage: Stage) -> DataFrame | None:
    """Nodes whose parents lead back to themselves (``id``), with their circle's lowest node (``circle``).

    ``links`` holds ``id`` and ``up``, its parent or NULL. The result is None if no circle exists.
    """
    state, reached = stage(links.withColumn("circle", F.col("id")), "ancestors"), None
    while True:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("circle").alias("_circle"))
        moved = stage(left_join_nulls_aside(state, above, "up")
                      .select("id", F.col("_up").alias("up"), F.least("circle", "_circle").alias("circle"),
                              F.coalesce(F.col("_circle") < F.col("circle"), F.lit(False)).alias("changed")), "ancestors")
        still, changed = moved.agg(F.count_distinct("up"), F.coalesce(F.max("changed"), F.lit(False))).first()
        state = moved.drop("changed")
        if still == 0:
            return None
        # Ancestors stop getting fewer once all of them lie on circles.
        if still == reached and not changed:
            ends = state.select(F.col("up").alias("id")).where(F.col("id").isNotNull()).distinct()
            return state.select("id", "circle").join(ends, "id")
        reached = still


def totals_below(nodes: DataFrame, totals: list[str], stage: Stage) -> DataFrame:
    """Per node the ``totals`` summed over itself and every node whose parents lead to it.

    ``nodes`` holds one row per ``id`` with its ``parent`` and columns to add up. A parent that is NULL
    or no node ends the chain. Nodes of a circle all lead to each other, so they get the same
    totals, each node counted once. ``stage(df, name)`` writes a round's rows and reads them back.
    """
    ids = nodes.select(F.col("id").alias("parent"), F.col("id").alias("up"))
    nodes = stage(left_join_nulls_aside(nodes, ids, "parent").drop("parent"), "nodes")
    circles = find_circles(nodes.select("id", "up"), stage)
    state = nodes
    if circles is not None:
        # A circle becomes one node without a parent.
        circles = stage(circles, "circles")
        parents = circles.select(F.col("id").alias("up"), F.col("circle").alias("_up"))
        state = (left_join_nulls_aside(nodes.join(circles, "id", "left"), parents, "up")
                 .groupBy(F.coalesce("circle", "id").alias("id"))
                 .agg(F.max(F.when(F.col("circle").isNull(), F.coalesce("_up", "up"))).alias("up"),
                      *[F.sum(c).cast(nodes.schema[c].dataType).alias(c) for c in totals]))
        state = stage(state, "subtotals")
    while not state.where(F.col("up").isNotNull()).isEmpty():
        below = (state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("id"))
                 .agg(*[F.sum(c).alias(f"_{c}") for c in totals]))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        state = stage(left_join_nulls_aside(state, above, "up").join(below, "id", "left").select(
            "id", F.col("_up").alias("up"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(nodes.schema[c].dataType).alias(c) for c in totals]),
            "subtotals")
    if circles is None:
        return state.select("id", *totals)
    places = nodes.select("id").join(circles, "id", "left").select("id", F.coalesce("circle", "id").alias("_node"))
    return places.join(state.withColumnRenamed("id", "_node"), "_node").select("id", *totals)
