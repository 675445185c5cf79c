"""Visit forecasts, modelled as a level per series times a weekday factor shared by all series.

The level is a recency-weighted median. It tracks sustained level shifts while staying robust to
the spikes that the forecast is meant to detect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from footwatch.functions.dates import date_literal
from footwatch.functions.measures import row_count, sum_or_zero
from footwatch.operators.attribution.feeds import campaign_day_visits
from footwatch.operators.dimensions import resolve_adgroup_device_type
from footwatch.sources.folders import materialize

_HALF_LIFE_DAYS = 7
# Cap on the ratio of a day's value to its series mean when pooling weekday factors.
_MAX_DAY_RATIO = 3.0
# Pseudo-count of average days per weekday, which shrinks factors with little data toward 1.
_PRIOR_DAYS = 5


def estimate_weekday_factor(history_df: DataFrame, series_col: str) -> Column:
    """Estimate weekday seasonality from ``value`` and return the factor for ``visit_date``."""
    ratio = col("value") / col("mean")
    pooled_factor = (F.sum(least(ratio, lit(_MAX_DAY_RATIO))) + _PRIOR_DAYS) / (
        count(lit(1)) + _PRIOR_DAYS
    )
    factors = dict(
        history_df.withColumn("mean", avg("value").over(Window.partitionBy(series_col)))
        .filter(col("mean") > 0)
        .groupBy(F.weekday("visit_date"))
        .agg(pooled_factor)
        .collect()
    )
    return lit([factors.get(weekday, 1.0) for weekday in range(7)])[
        F.weekday("visit_date")
    ]


def estimate_recent_levels(
    history_df: DataFrame, series_col: str, factor: Column
) -> DataFrame:
    """Estimate each series' ``level`` as the recency-weighted median of ``value / factor``."""
    window = Window.partitionBy(series_col)
    age_days = datediff(F.max("visit_date").over(window), "visit_date")
    cumulative_share = F.sum("weight").over(window.orderBy("adjusted")) / F.sum(
        "weight"
    ).over(window)
    return (
        history_df.withColumn("adjusted", col("value") / factor)
        .withColumn("weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS))
        .withColumn("in_upper_half", cumulative_share >= 0.5)
        .groupBy(series_col)
        .agg(
            F.min(when(col("in_upper_half"), col("adjusted"))).alias("level"),
            row_count("history_days"),
            F.max("visit_date").alias("last_day"),
        )
    )


def forecast_campaign_visits(
    counted_df: DataFrame,
    last_training_day: date,
    horizon_days: int = 7,
    min_history_days: int = 14,
) -> DataFrame:
    """Forecast daily visits for each campaign active in the last week of the training period.

    ``actual`` is populated for days already in the feed; it never affects ``predicted``.
    """
    cutoff = date_literal(last_training_day)
    daily_visits_df = materialize(campaign_day_visits(counted_df))
    history_df = daily_visits_df.filter(col("visit_date") <= cutoff).withColumn(
        "value", greatest("visits", lit(0))
    )
    factor = estimate_weekday_factor(history_df, "campaign_id")
    is_active = col("last_day") > date_sub(cutoff, 7)
    forecast_dates = sequence(date_add(cutoff, 1), date_add(cutoff, horizon_days))
    return (
        estimate_recent_levels(history_df, "campaign_id", factor)
        .filter(is_active & (col("history_days") >= min_history_days))
        .withColumn("visit_date", explode(forecast_dates))
        .join(
            daily_visits_df.filter(col("visit_date") > cutoff),
            ["campaign_id", "visit_date"],
            "left",
        )
        .select(
            "campaign_id",
            "visit_date",
            col("visits").alias("actual"),
            (col("level") * factor).alias("predicted"),
        )
    )


def predict_expected_visits(
    monitored_df: DataFrame,
    counted_df: DataFrame,
    targeting_df: DataFrame,
    last_training_day: date,
) -> DataFrame:
    """Predict visits from impressions for each ad group day after the training period.

    Ad groups without training data fall back to their device type's rate, then the overall rate.
    """
    join_keys = ["adgroup_id", "visit_date"]
    examples_df = materialize(
        monitored_df.join(
            counted_df.groupBy(*join_keys).agg(sum_or_zero("visit").alias("actual")),
            join_keys,
        ).join(resolve_adgroup_device_type(targeting_df), "adgroup_id", "left")
    )
    is_training = col("visit_date") <= date_literal(last_training_day)
    visits = greatest("actual", lit(0))
    history_df = examples_df.filter(is_training).withColumn(
        "value", visits / col("impressions")
    )
    factor = estimate_weekday_factor(history_df, "adgroup_id")
    rate = coalesce("level", _visit_rate_for_device(history_df, visits))
    return (
        examples_df.filter(~is_training)
        .join(
            estimate_recent_levels(history_df, "adgroup_id", factor),
            "adgroup_id",
            "left",
        )
        .select(
            *join_keys,
            "impressions",
            "actual",
            (col("impressions") * rate * factor).alias("expected"),
        )
    )


def _visit_rate_for_device(history_df: DataFrame, visits: Column) -> Column:
    """Return visits per impression for a row's ``device_type``, defaulting to the overall rate.

    There are at most six device types, so their totals are safe to collect to the driver.
    """
    device_totals = (
        history_df.groupBy("device_type")
        .agg(F.sum(visits).alias("visits"), F.sum("impressions").alias("impressions"))
        .collect()
    )
    device_rates = [
        when(
            col("device_type").eqNullSafe(row.device_type), row.visits / row.impressions
        )
        for row in device_totals
    ]
    overall_rate = sum(row.visits for row in device_totals) / max(
        1, sum(row.impressions for row in device_totals)
    )
    return coalesce(*device_rates, lit(overall_rate))
