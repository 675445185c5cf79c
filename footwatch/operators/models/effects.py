"""Two-way models that separate campaign effects on visits from day or publisher effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, lit, log, median, try_divide

from footwatch.functions.measures import row_count, sum_columns
from footwatch.operators.attribution.feeds import (
    FEED_VISIT_COLUMNS,
    campaign_day_visits,
    feed_totals,
)
from footwatch.operators.dimensions import build_campaign_lookup
from footwatch.operators.frames import union_by_name
from footwatch.operators.joins import choose_join_hint, join_lookup
from footwatch.operators.models.medians import exact_median
from footwatch.sources.folders import IterationStore, materialize

# Histogram bin width for log visits. The median bin holds about 0.1% of a day's campaigns.
_LOG_BIN_WIDTH = 2**-10


def visit_day_effects(counted_df: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Decompose log visits into a level per campaign and a factor per day using median polish.

    ``surprise`` is the residual ratio after both effects, so a feed-wide incident does not flag
    every campaign. A campaign's median covers only its own days, so a window function is enough.
    A day's median covers all campaigns and is computed without shuffling them all to one task.
    """
    cells_df = materialize(campaign_day_visits(counted_df).filter(col("visits") > 0))
    join_hint = choose_join_hint(cells_df.select("visit_date").distinct())
    log_visits = log("visits")
    campaign_effect = median(log_visits - col("day_effect")).over(
        Window.partitionBy("campaign_id")
    )

    iteration_store = IterationStore(counted_df.sparkSession)
    fit_df = cells_df.withColumn("day_effect", lit(0.0))
    for _ in range(num_iterations):
        campaign_fit_df = iteration_store.save(
            fit_df.select(*cells_df.columns, campaign_effect.alias("campaign_effect"))
        )
        residual = log_visits - col("campaign_effect")
        day_effects_df = exact_median(
            campaign_fit_df, "visit_date", residual, _LOG_BIN_WIDTH, join_hint
        )
        fit_df = join_lookup(
            campaign_fit_df,
            join_hint(day_effects_df.toDF("visit_date", "day_effect")),
            "visit_date",
        )

    level = exp("campaign_effect")
    factor = exp("day_effect")
    return fit_df.select(
        *cells_df.columns,
        level.alias("campaign_level"),
        factor.alias("day_factor"),
        (col("visits") / (level * factor)).alias("surprise"),
    )


def feed_gap_factors(counted_df: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Decompose the offline-to-online visit ratio into campaign and publisher factors.

    Uses iterative proportional fitting: each dimension's factors are updated in turn to match its
    offline totals, holding the other dimension's factors fixed.
    """
    cells_df = materialize(
        counted_df.dropna(subset=["campaign_id", "publisher_text"])
        .groupBy(
            col("campaign_id").alias("campaign"),
            col("publisher_text").alias("publisher"),
        )
        .agg(*feed_totals())
        .filter(least(*FEED_VISIT_COLUMNS) > 0)
    )
    join_hints = {
        dim: choose_join_hint(cells_df.select(dim).distinct())
        for dim in ("campaign", "publisher")
    }
    factor = F.sum("offline_visits") / F.sum(col("online_visits") * col("factor"))
    agg_exprs = [
        row_count("cells"),
        *sum_columns(*FEED_VISIT_COLUMNS),
        factor.alias("factor"),
    ]

    def join_factors(dim: str, factors_df: DataFrame) -> DataFrame:
        return join_lookup(
            cells_df, join_hints[dim](factors_df.select(dim, "factor")), dim
        )

    scaled_df = cells_df.withColumn("factor", lit(1.0))
    for _ in range(num_iterations):
        campaigns_df = materialize(scaled_df.groupBy("campaign").agg(*agg_exprs))
        publishers_df = (
            join_factors("campaign", campaigns_df).groupBy("publisher").agg(*agg_exprs)
        )
        scaled_df = join_factors("publisher", publishers_df)

    return union_by_name(
        factors_df.select(
            lit(dim).alias("kind"),
            col(dim).cast("string").alias("member"),
            "cells",
            *FEED_VISIT_COLUMNS,
            "factor",
        )
        for dim, factors_df in {
            "campaign": campaigns_df,
            "publisher": publishers_df,
        }.items()
    )


def feed_calibration_fit(pairs_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of offline on online visits per tenant, with no intercept.

    Each ad group day in ``pairs_df`` with both totals is a data point, weighted by its campaign's
    row count. Identical points are pre-aggregated to keep the second pass cheap.
    """
    tenant_lookup_df = build_campaign_lookup(
        campaigns_df.filter(col("tenant_id").isNotNull()), "tenant_id"
    )
    points_df = materialize(
        join_lookup(
            pairs_df.dropna(subset=list(FEED_VISIT_COLUMNS)),
            tenant_lookup_df,
            "campaign_id",
        )
        .groupBy("tenant_id", *FEED_VISIT_COLUMNS)
        .agg(*sum_columns("copies"))
    )
    offline, online = (col(name).cast("double") for name in FEED_VISIT_COLUMNS)
    weight = col("copies")
    slope = try_divide(
        F.sum(weight * online * offline), F.sum(weight * online * online)
    )
    slopes_df = points_df.groupBy("tenant_id").agg(slope.alias("slope"))
    mean_abs_error = F.sum(weight * F.abs(offline - col("slope") * online)) / F.sum(
        weight
    )
    return (
        join_lookup(points_df, slopes_df, "tenant_id")
        .groupBy("tenant_id")
        .agg(
            F.sum(weight).alias("points"),
            F.max("slope").alias("slope"),
            mean_abs_error.alias("mean_abs_error"),
        )
    )
