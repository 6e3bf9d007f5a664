"""Grouped aggregates beyond plain count/min/max: latest by order and arg-min.

Both pack the ordering and the wanted values into one struct and take its
maximum, so the aggregate is partial (map-side) and then final: each task
sends one row per group, however skewed the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# The order of records: event time, then position in the log.
ORD = ("ts", "partition", "offset")


def latest_by(frame: DataFrame, keys: Sequence[str], values: Sequence[str],
              order: Sequence[str] = ORD) -> DataFrame:
    """Per group of ``keys``, the ``values`` of the row greatest by ``order``."""
    packed = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_latest")
    return frame.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest._v_{v}").alias(v) for v in values])


def coldest(frame: DataFrame, keys: Sequence[str], values: Sequence[str],
            measure: str = "temperature", order: Sequence[str] = ORD) -> DataFrame:
    """Per group of ``keys``, the row with the lowest ``measure``.

    On equal ``measure`` the row greatest by ``order`` wins, as a running
    minimum that lets a newer record replace an equal one would keep it.
    """
    packed = F.max(F.struct((-F.col(measure)).alias("_neg"),
                            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_best")
    return frame.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_best._v_{v}").alias(v) for v in values])
