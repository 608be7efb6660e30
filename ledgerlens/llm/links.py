"""Groups of linked things: connected components, and tiles for comparing large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for each id in ``links`` (longs ``a`` and ``b``).

    In each round every id points to the smallest one among itself and its
    neighbours; pointers are followed to their ends, in steps that double, and
    links are drawn anew between the ends.  Each end takes at least one other id
    with it, so their number halves and rounds are few.  Nothing is gathered per
    component: a hub with many links only adds rows to sums and joins that Spark
    can split.
    """
    links = _between(links)
    found = None
    while found is None or not links.isEmpty():
        ends = links.select(F.col("a").alias("id"), F.col("b").alias("near")).unionAll(links.select("b", "a"))
        to = ends.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("to"))
        while True:
            step = materialize(to.join(to.toDF("to", "next"), "to"))
            to = step.select("id", F.col("next").alias("to"))
            if step.where("to <> next").isEmpty():
                break
        found = to.toDF("id", "component") if found is None else materialize(
            found.join(to.toDF("component", "next"), "component", "left")
            .select("id", F.coalesce("next", "component").alias("component")))
        links = _between(links.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    return found


def _between(links: DataFrame) -> DataFrame:
    """Each link between two ids once."""
    return materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def in_tiles(rows: DataFrame, key: list[str], row_id: str, tile_rows: int) -> DataFrame:
    """Deal the rows of each ``key`` over tiles, so that any two of them share a tile.

    A key with up to ``tile_rows`` rows is one tile.  A larger one is split into
    parts, and there is a tile for each two of them: new columns ``low`` and
    ``high`` name the two, ``part`` the row's own.
    """
    sizes = rows.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    dealt = rows.join(sizes, key).withColumn("part", F.pmod(F.xxhash64(row_id), "parts"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label
