"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Spark's optimizer substitutes a column's expression into every filter
    pushed below the projection that defines it. For an expensive
    expression that several later predicates read (a JSON parse read by a
    dozen field checks), that multiplies the work per row. Producing the
    columns through a one-row generator keeps later filters and projections
    reading the computed value instead.
    """
    one = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select("*", F.inline(one))
