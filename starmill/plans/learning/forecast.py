"""Daily store demand forecast: recent store level x day-of-week share x chain-wide seasonal factor."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    median,
    pmod,
    try_divide,
    when,
)

from starmill.functions.conditions import all_not_null
from starmill.functions.dates import date_of
from starmill.retail.tables import read_table
from starmill.sources.scratch import materialize

CUTOFF_DATE = date(2025, 11, 3)
HORIZON_WEEKS = 4
# Exponential decay for a store's level: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Prior weight, in number of sales, used to shrink a store's day-of-week shares towards the chain-wide shares.
WEEKDAY_PRIOR = 1000
# Cap daily demand at this multiple of the store's median to limit the effect of outliers such as catering orders.
OUTLIER_DAY_FACTOR = 6
# The seasonal factor is estimated from a single prior year, so clamp it to these bounds.
SEASONAL_FACTOR_BOUNDS = (0.8, 1.25)
WEEKS_PER_YEAR = 52


def store_demand_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast each store's daily sales count for four weeks from the cutoff, using only earlier sales.

    ``actual`` is the observed count. ``baseline`` is the seasonal naive forecast: the count on the same weekday
    of the last week before the cutoff.
    """
    day_offset = datediff(date_of("order_datetime"), lit(cut_off))
    daily_demand = materialize(
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id") & (day_offset < 7 * HORIZON_WEEKS))
        .groupBy(
            "store_id",
            floor(day_offset / 7).alias("week"),
            pmod(day_offset, lit(7)).alias("weekday"),
        )
        .agg(count("*").alias("demand"))
    )
    median_demand = median("demand").over(Window.partitionBy("store_id"))
    history = daily_demand.filter(col("week") < 0).withColumn(
        "usual", least("demand", median_demand * OUTLIER_DAY_FACTOR)
    )
    chain_shares, seasonal_factor = _estimate_chain_seasonality(history)

    store_stats = history.groupBy("store_id").agg(
        _weekly_level(before_week=0).alias("level"),
        F.sum("usual").alias("all_days"),
        _sum_by_weekday(col("usual")).alias("by_weekday"),
        _sum_by_weekday(when(col("week") == -1, col("demand"))).alias("last_week"),
    )
    weekday = col("weekday")
    weekday_share = (
        col("by_weekday")[weekday] + WEEKDAY_PRIOR * lit(chain_shares)[weekday]
    ) / (col("all_days") + WEEKDAY_PRIOR)
    return (
        store_stats.withColumn("week", explode(lit(list(range(HORIZON_WEEKS)))))
        .withColumn("weekday", explode(lit(list(range(7)))))
        .join(
            daily_demand.filter(col("week") >= 0),
            ["store_id", "week", "weekday"],
            "left",
        )
        .select(
            "store_id",
            date_add(lit(cut_off), col("week") * 7 + weekday).alias("forecast_date"),
            coalesce("demand", lit(0)).alias("actual"),
            col("last_week")[weekday].alias("baseline"),
            (col("level") * weekday_share * seasonal_factor).alias("forecast"),
        )
    )


def _estimate_chain_seasonality(history: DataFrame) -> tuple[list[float], float]:
    """Return the chain-wide day-of-week shares and the seasonal factor from the same four weeks a year earlier."""
    in_prior_year_horizon = col("week").between(
        -WEEKS_PER_YEAR, HORIZON_WEEKS - WEEKS_PER_YEAR - 1
    )
    prior_year_weekly_avg = (
        F.sum(when(in_prior_year_horizon, col("usual"))) / HORIZON_WEEKS
    )
    weekday_totals, seasonal_factor = history.agg(
        _sum_by_weekday(col("usual")),
        try_divide(prior_year_weekly_avg, _weekly_level(before_week=-WEEKS_PER_YEAR)),
    ).first()
    lower, upper = SEASONAL_FACTOR_BOUNDS
    return [demand / (sum(weekday_totals) or 1) for demand in weekday_totals], min(
        max(seasonal_factor or 1.0, lower), upper
    )


def _weekly_level(before_week: int) -> Column:
    """Aggregate exponentially weighted mean weekly demand since the first sale, counting empty weeks as zero."""
    age_weeks = when(col("week") < before_week, before_week - 1 - col("week"))
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max(age_weeks) + 1)) / (1 - WEEKLY_DECAY)
    return F.sum(col("usual") * F.pow(WEEKLY_DECAY, age_weeks)) / total_weight


def _sum_by_weekday(demand: Column) -> Column:
    """Aggregate demand into an array of seven day-of-week totals, starting with the weekday of the cutoff."""
    return array(
        *(
            coalesce(F.sum(when(col("weekday") == day, demand)), lit(0))
            for day in range(7)
        )
    )
