"""Daily demand forecasts per terminal, for staffing.

A forecast is the terminal's usual level, times how busy that month and weekday
are over all terminals, times a correction that keeps rare peaks from raising
every day. Recent years weigh more, since demand moves from year to year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpimart.sources.workspace import stored


def _usual_ratio(fitted: DataFrame) -> DataFrame:
    """Per terminal, the factor on its fitted sales that leaves the least absolute error.

    That is the median of actual to fitted sales, weighted by fitted sales. A
    terminal has one row a day, so ranking its rows stays small.
    """
    ratios = fitted.where("fitted > 0").select(
        "terminal", (F.col("sales") / F.col("fitted")).alias("ratio"), (F.col("weight") * F.col("fitted")).alias("share"))
    by_terminal = Window.partitionBy("terminal")
    passed = F.sum("share").over(by_terminal.orderBy("ratio")) >= F.sum("share").over(by_terminal) / 2
    return ratios.withColumn("passed", passed).where("passed").groupBy("terminal").agg(F.min("ratio").alias("correction"))


def forecast_days(daily: DataFrame, year: int, *, half_life: float = 1.0, prior: float = 1.0) -> DataFrame:
    """Forecast every service day of `year` from the days before it.

    daily: terminal, service_date and sales (never null), one row per service day.
    half_life: years after which a day counts half. prior: days of the overall
    level mixed into each terminal's, which steadies terminals with a short history.

    Returns terminal, service_date, actual_sales and predicted_sales, which is
    finite and never negative. Terminals without earlier days get the overall
    level and correction; without any earlier day the forecast is 0.
    """
    begin = F.lit(dt.date(year, 1, 1))
    calendar = [F.month("service_date").alias("month"), F.weekday("service_date").alias("weekday")]
    known = stored(daily.where(F.col("service_date") < begin).select(
        "terminal", "sales", *calendar, F.pow(F.lit(0.5), (year - 1 - F.year("service_date")) / half_life).alias("weight")), "known-days")
    sold = F.sum(F.col("weight") * F.col("sales"))
    usual = F.coalesce(known.agg((sold / F.sum("weight")).alias("usual")).scalar(), F.lit(0.0))

    # Terminals differ in size and in the months they open, so busyness is measured against each one's own mean.
    means = known.groupBy("terminal").agg((sold / F.sum("weight")).alias("mean"))
    busyness = known.join(means, "terminal").groupBy("month", "weekday").agg(
        F.try_divide(sold, F.sum(F.col("weight") * F.col("mean"))).alias("busyness"))
    busyness = stored(busyness.where("busyness is not null"), "busyness")

    placed = known.join(F.broadcast(busyness), ["month", "weekday"])  # at most 84 rows
    sums = placed.groupBy("terminal").agg(sold.alias("sold"), F.sum(F.col("weight") * F.col("busyness")).alias("days"))
    levels = stored(sums.select("terminal", ((F.col("sold") + prior * usual) / (F.col("days") + prior)).alias("level")), "levels")
    fitted = placed.join(levels, "terminal").withColumn("fitted", F.col("level") * F.col("busyness"))
    terminals = stored(levels.join(_usual_ratio(fitted), "terminal", "left"), "terminals")
    correction = terminals.agg(F.avg("correction")).scalar()

    asked = daily.where((F.col("service_date") >= begin) & (F.col("service_date") < F.lit(dt.date(year + 1, 1, 1))))
    predicted = F.coalesce("level", usual) * F.coalesce("busyness", F.lit(1.0)) * F.coalesce("correction", correction, F.lit(1.0))
    return asked.select("terminal", "service_date", "sales", *calendar).join(terminals, "terminal", "left").join(
        F.broadcast(busyness), ["month", "weekday"], "left").select(
        "terminal", "service_date", F.col("sales").alias("actual_sales"), F.greatest(predicted, F.lit(0.0)).alias("predicted_sales"))
