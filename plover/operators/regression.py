"""One-feature least squares: whole-table and per-group fits, scoring and hold-out splits.

A fit is a handful of aggregates (count, slope, intercept, min and max of x, mean of y), so it is
one partial-then-final aggregate: only those moments cross the shuffle, and a group of any size
is summed across many tasks. When every x of a group is equal the slope is 0 and the intercept
the mean of y.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.functions.split import split_hash


def _ols_aggregates(x: str, y: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.avg(y).alias("_ymean"),
    ]


def _finish(fit: DataFrame, keys: list[str]) -> DataFrame:
    constant = F.col("_xmin") == F.col("_xmax")
    empty = F.col("n") == 0
    return fit.select(
        *keys,
        F.when(empty, None).when(constant, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(empty, None).when(constant, F.col("_ymean")).otherwise(F.col("_intercept")).alias("intercept"),
        F.col("n"),
    )


def fit_ols(points: DataFrame, x: str, y: str) -> DataFrame:
    """One-row model (slope, intercept, n) over all points; null slope and intercept when empty."""
    return _finish(points.agg(*_ols_aggregates(x, y)), [])


def fit_ols_by_group(points: DataFrame, keys: list[str] | str, x: str, y: str) -> DataFrame:
    """One model row (keys, slope, intercept, n) per group; groups never share a fit."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _finish(points.groupBy(*keys).agg(*_ols_aggregates(x, y)), keys)


def linear_prediction(x: Column, slope: Column, intercept: Column) -> Column:
    """intercept + slope * x."""
    return intercept + slope * x


def score_with_constants(points: DataFrame, x: str, slope: float | None, intercept: float | None,
                         out: str = "predicted") -> DataFrame:
    """Apply a whole-table model, given as two numbers, to every point."""
    s = F.lit(slope).cast("double")
    b = F.lit(intercept).cast("double")
    return points.withColumn(out, linear_prediction(F.col(x).cast("double"), s, b))


def model_constants(model: DataFrame) -> tuple[float | None, float | None]:
    """Read the slope and intercept of a one-row model (a bounded read of two numbers)."""
    row = model.select("slope", "intercept").first()
    if row is None:
        return None, None
    return row["slope"], row["intercept"]


def score_by_group(points: DataFrame, models: DataFrame, keys: list[str] | str, x: str,
                   out: str = "predicted") -> DataFrame:
    """Join each point with its own group's model and predict; groups without a model drop out."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    scored = points.join(models.select(*keys, "slope", "intercept"), keys, "inner")
    return scored.withColumn(out, linear_prediction(F.col(x), F.col("slope"), F.col("intercept")))


def exact_holdout(rows: DataFrame, group: str, split_key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Mark the ceil(fraction * n) rows of each group with the smallest split hash as held out.

    Ties on the hash are broken by ``split_key``. Used on small bounded groups (the bars of one
    message), where an exact count matters; large tables use the per-row hash threshold.
    """
    h = split_hash(F.col(split_key), seed)
    w = Window.partitionBy(group).orderBy(h, F.col(split_key))
    n = F.count(F.lit(1)).over(Window.partitionBy(group))
    # Decimal arithmetic keeps ceil exact: in doubles 0.2 * 15 is just above 3.
    quota = F.ceil(n * F.lit(Decimal(str(fraction))))
    return rows.withColumn("held_out", F.row_number().over(w) <= quota)
