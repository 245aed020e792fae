"""Operators over one-minute price bars: distinct and daily bars, a day-by-day backtest, and prices as of a moment.

Work is split by symbol and day, so a symbol with many bars is spread over many tasks. What has to run
on from day to day is carried by one small row per symbol and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PRICES = ("open", "high", "low", "close", "volume")


def distinct_bars(bars: DataFrame, columns: tuple[str, ...] = PRICES) -> DataFrame:
    """Each symbol and bar time once: the bar of the latest-published message (ties: the largest message id)."""
    row = F.struct(*columns)
    found = bars.where("symbol IS NOT NULL AND bar_time IS NOT NULL").groupBy("symbol", "bar_time").agg(
        F.max_by(row, F.struct("publish_ts", "message_id", row)).alias("bar"))
    return found.select("symbol", "bar_time", "bar.*")


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day of distinct minute bars; null values are skipped."""
    def when_known(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("bar_time"))

    return bars.groupBy("symbol", F.to_date("bar_time").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"), F.min_by("open", when_known("open")).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", when_known("close")).alias("close"), F.sum("volume").alias("volume"))


def models_before_each_day(bars: DataFrame) -> DataFrame:
    """The line of close on open through all earlier days' bars: symbol, day, train_bars, slope, intercept.

    Each day is summed up once, about its own means. Running totals over the days give every day's fit, so
    no bar is read again for later days, and later days never change a fit.
    """
    x, y = F.col("open"), F.col("close")
    days = bars.groupBy("symbol", F.to_date("bar_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"), F.var_pop(x).alias("vx"),
        F.covar_pop(x, y).alias("cxy"), F.min(x).alias("low"), F.max(x).alias("high"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Means are taken from the first day's on, which keeps the sums small and exact.
    moved = days.select("*", (F.col("mx") - F.first("mx").over(by_day)).alias("dx"), (F.col("my") - F.first("my").over(by_day)).alias("dy"),
                        F.first("mx").over(by_day).alias("x0"), F.first("my").over(by_day).alias("y0"))
    n, dx, dy = F.col("n"), F.col("dx"), F.col("dy")
    sums = {"train_bars": n, "sx": n * dx, "sy": n * dy, "sxx": n * (F.col("vx") + dx * dx), "sxy": n * (F.col("cxy") + dx * dy)}
    totals = moved.select("symbol", "day", "x0", "y0", *[F.sum(v).over(earlier).alias(k) for k, v in sums.items()],
                          (F.min("low").over(earlier) == F.max("high").over(earlier)).alias("flat")).where("train_bars > 0")
    slope = F.when(F.col("flat"), 0.0).otherwise(F.try_divide(
        F.col("sxy") - F.col("sx") * F.col("sy") / F.col("train_bars"), F.col("sxx") - F.col("sx") * F.col("sx") / F.col("train_bars")))
    fitted = totals.withColumn("slope", slope)
    intercept = F.col("y0") + F.col("sy") / F.col("train_bars") - F.col("slope") * (F.col("x0") + F.col("sx") / F.col("train_bars"))
    return fitted.select("symbol", "day", "train_bars", "slope", intercept.alias("intercept"))


def backtest(bars: DataFrame) -> DataFrame:
    """Errors of each day's predictions by the line of the days before, beside those of close = open."""
    known = bars.where("open IS NOT NULL AND close IS NOT NULL")
    tested = known.withColumn("day", F.to_date("bar_time")).join(models_before_each_day(known), ["symbol", "day"])

    def root_mean_square(error: Column) -> Column:
        return F.sqrt(F.avg(error * error))

    return tested.groupBy("symbol", "day").agg(
        F.first("train_bars").alias("train_bars"), F.count(F.lit(1)).alias("test_bars"),
        root_mean_square(F.col("intercept") + F.col("slope") * F.col("open") - F.col("close")).alias("rmse"),
        root_mean_square(F.col("open") - F.col("close")).alias("naive_rmse"))


def latest_bar(moments: DataFrame, bars: DataFrame, at: str) -> DataFrame:
    """``moments`` (with symbol and the time ``at``) beside ``found``: bar_time and close of the latest bar up to then, or null.

    Moments and bars of a symbol and day are walked through together. The last bar of each day is handed on to the days behind it.
    """
    columns = moments.columns
    both = moments.select(F.struct(*columns).alias("moment"), "symbol", F.col(at).alias("time"), F.lit(None).cast("double").alias("close")).unionByName(
        bars.where("close IS NOT NULL").select(F.lit(None).alias("moment"), "symbol", F.col("bar_time").alias("time"), "close"), allowMissingColumns=True)
    bar = F.when(F.col("moment").isNull(), F.struct(F.col("time").alias("bar_time"), "close"))
    both = both.select("*", F.to_date("time").alias("day"), bar.alias("bar"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("symbol", "day").agg(F.max("bar").alias("last")).select("symbol", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    within = Window.partitionBy("symbol", "day").orderBy("time", F.col("moment").isNotNull())
    walked = both.withColumn("found", F.last("bar", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))).where("moment IS NOT NULL")
    return walked.join(carried, ["symbol", "day"]).select("moment.*", F.coalesce("found", "carried").alias("found"))
