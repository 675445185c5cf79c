"""Level shift detection for a campaign's daily visits, using binary segmentation."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from footwatch.operators.attribution.feeds import campaign_day_visits

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "mean": pa.float64()})
)


def detect_campaign_level_shifts(
    eligible_visits: DataFrame, min_days: int = 7, min_ratio: float = 1.5
) -> DataFrame:
    """Split each campaign's daily visits into segments with a stable mean.

    The feed is first aggregated per campaign and day, so the date range bounds each series' length.
    """
    exact_min_ratio = Fraction(str(min_ratio))

    @arrow_udf("array<struct<start: int, stop: int, mean: double>>")
    def segment_udf(series: pa.Array) -> pa.Array:
        segments = [
            segment_series(values, min_days, exact_min_ratio)
            for values in series.to_pylist()
        ]
        return pa.array(segments, _SEGMENTS_ARROW_TYPE)

    visit_dates = col("series.visit_date")
    return (
        campaign_day_visits(eligible_visits)
        .groupBy("campaign_id")
        .agg(sort_array(collect_list(struct("visit_date", "visits"))).alias("series"))
        .select("*", inline(segment_udf("series.visits")))
        .select(
            "campaign_id",
            visit_dates[col("start")].alias("first_day"),
            visit_dates[col("stop") - 1].alias("last_day"),
            (col("stop") - col("start")).cast("long").alias("observed_days"),
            col("mean").alias("mean_visits"),
        )
    )


def segment_series(
    values: Sequence[int], min_days: int, min_ratio: Fraction
) -> list[tuple[int, int, float]]:
    """Return the (start, stop, mean) of each segment. All comparisons use exact arithmetic."""
    prefix_sums = [0, *accumulate(values)]

    def segment_mean(start: int, stop: int) -> Fraction:
        return Fraction(prefix_sums[stop] - prefix_sums[start], stop - start)

    segments, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        split = _find_best_split(prefix_sums, start, stop, min_days)
        if split is not None:
            lower_mean, higher_mean = sorted(
                [segment_mean(start, split), segment_mean(split, stop)]
            )
            if higher_mean > max(0, min_ratio * lower_mean):
                pending += [(split, stop), (start, split)]
                continue
        segments.append((start, stop, float(segment_mean(start, stop))))
    return segments


def _find_best_split(
    prefix_sums: Sequence[int], start: int, stop: int, min_days: int
) -> int | None:
    """Return the earliest split that minimises squared error, or None if the segment is too short."""
    length = stop - start
    total = prefix_sums[stop] - prefix_sums[start]
    best_split, best_gain, best_scale = None, -1, 1
    for split in range(start + min_days, stop - min_days + 1):
        # The reduction in squared error is proportional to gain / scale.
        gain = (
            length * (prefix_sums[split] - prefix_sums[start]) - (split - start) * total
        ) ** 2
        scale = (split - start) * (stop - split)
        if gain * best_scale > best_gain * scale:
            best_split = split
            best_gain = gain
            best_scale = scale
    return best_split
