"""Expected outbreaks per location in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.session import use_utc
from epiflow.sources.tables import read_history


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_text() -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)


def monthly_counts(events: DataFrame) -> DataFrame:
    """Outbreaks (``n``, also 0) per location and month that has rows; ``events``: location, ts and is_anomaly."""
    return (events.where("ts IS NOT NULL").groupBy("location", _month_number("ts").alias("month"))
            .agg(F.count_if(F.col("is_anomaly") == 1).alias("n")))


def forecast_outbreaks(events: DataFrame, horizon: int = 3, half_life: float = 6.0) -> DataFrame:
    """:func:`forecast_months` for single events with location, ts and is_anomaly."""
    return forecast_months(monthly_counts(events), horizon, half_life)


def forecast_months(monthly: DataFrame, horizon: int = 3, half_life: float = 6.0) -> DataFrame:
    """A forecast for each location that had an outbreak and each of the next ``horizon`` months.

    ``monthly`` is what :func:`monthly_counts` gives. A location's level is
    its mean outbreaks per month, where a month counts half as much as one
    ``half_life`` months later, and months without outbreaks count as 0. It is
    scaled by the season: outbreaks everywhere in that month of the year
    against an average month, 1 for months of the year not seen yet. Returns
    location, year_month, expected and last_year (outbreaks in the latest
    twelve months). Without outbreaks the result is empty.
    """
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0
    outbreaks = monthly.where("n > 0")

    weight = F.pow(F.lit(0.5), (last - F.col("month")) / half_life)
    all_weights = sum(0.5 ** ((last - m) / half_life) for m in range(first, last + 1))
    levels = outbreaks.groupBy("location").agg(
        (F.sum(F.col("n") * weight) / all_weights).alias("level"),
        F.coalesce(F.sum(F.when(F.col("month") > last - 12, F.col("n"))), F.lit(0)).alias("last_year"))

    months = monthly.sparkSession.range(first, last + 1).withColumnRenamed("id", "month")
    by_season = (months.join(outbreaks.groupBy("month").agg(F.sum("n").alias("n")), "month", "left").na.fill(0)
                 .groupBy((F.col("month") % 12).alias("of_year")).agg(F.avg("n").alias("mean"), F.sum("n").alias("n"),
                                                                     F.count("*").alias("months")))
    total = by_season.agg(F.sum("n") / F.sum("months")).first()[0]
    season = by_season.select("of_year", (F.col("mean") / F.lit(total or 1.0)).alias("season"))  # at most twelve rows

    coming = levels.withColumn("month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))))
    return (coming.withColumn("of_year", (F.col("month") % 12).cast("long")).join(F.broadcast(season), "of_year", "left")
            .select("location", _month_text().alias("year_month"),
                    (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("expected"), "last_year"))


def outbreak_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Expected outbreaks per location for the months after the labelled history ends."""
    use_utc(spark)
    return forecast_outbreaks(read_history(spark, data_dir), horizon)


def forecast_errors(events: DataFrame, months: int = 12) -> DataFrame:
    """Forecasts for the latest ``months`` months, each made from the months before it, and what came.

    One row for each of these months and each location that had rows by then.
    Without an earlier month there is nothing to forecast from, so the first
    month of all is left out. The history is read once; the forecasts work on
    its monthly counts.
    """
    monthly = monthly_counts(events).checkpoint()
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    tested = [] if span["last"] is None else range(max(span["first"], span["last"] - months) + 1, span["last"] + 1)
    made = monthly.sparkSession.createDataFrame([], "l string, m int, forecast double")
    for month in tested:
        made = made.union(forecast_months(monthly.where(F.col("month") < month))
                          .where(F.col("year_month") == f"{month // 12:04d}-{month % 12 + 1:02d}")
                          .select("location", F.lit(month), "expected"))
    since = monthly.groupBy("location").agg(F.min("month").alias("since"))
    rows = since.select("location", F.explode(F.filter(F.array(*map(F.lit, tested)).cast("array<int>"),
                                                       lambda m: m >= F.col("since"))).alias("month"))
    came = monthly.select(F.col("location").alias("l"), F.col("month").alias("m"), F.col("n").alias("actual"))

    def same() -> Column:
        return F.col("location").eqNullSafe(F.col("l")) & (F.col("month") == F.col("m"))

    return (rows.join(made, same(), "left").drop("l", "m").join(came, same(), "left").na.fill(0, ["forecast", "actual"])
            .select("location", _month_text().alias("year_month"), "forecast", "actual",
                    (F.col("forecast") - F.col("actual")).alias("error")))


def outbreak_forecast_error(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """How far the forecasts of the last ``months`` months were from the outbreaks that came."""
    use_utc(spark)
    return forecast_errors(read_history(spark, data_dir), months)
