"""Top-k per group, ranked with ``row_number`` over a window partitioned by the group.

Spark plans it as a ``WindowGroupLimit`` that keeps only ``k`` rows per group in each
task before the shuffle, so it holds for very many items per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_keyed(df: DataFrame, group: Sequence[str], item: str, score: str, k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows ranked by ``score`` descending, then ``item`` ascending; ranks 1..k."""
    w = Window.partitionBy(*group).orderBy(F.desc(score), F.asc(item))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
