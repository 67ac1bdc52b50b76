"""Min-max scaling over a whole column without vectors or a global window.

The minimum and maximum come from one scalar subquery (a single partial +
final aggregate); Spark runs it once and inlines the two values into the
projection, so the scaled rows never leave their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale(df: DataFrame, column: str, output: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) over all rows; 0.5 for every row when max = min."""
    lo = df.select(F.min(column)).scalar()
    hi = df.select(F.max(column)).scalar()
    x = F.col(column).cast("double")
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))
    return df.withColumn(output, scaled)
