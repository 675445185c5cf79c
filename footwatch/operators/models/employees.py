"""Employee classifier for device-place pairs, trained on existing employee flags."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count_if,
    exp,
    lit,
    log1p,
    when,
)

from footwatch.functions.conditions import is_true
from footwatch.functions.dates import date_literal, hour_mask
from footwatch.functions.measures import row_count, sum_columns
from footwatch.operators.fraud.devices import SHIFT_HOURS
from footwatch.operators.visits.true_visits import (
    parse_visit_hours,
    filter_identified_rows,
)
from footwatch.sources.folders import materialize

_LOGGER = logging.getLogger(__name__)
_FEATURES = ("hours", "days", "long_days", "longest_day", "closed_hours")


def compute_employee_scores(visits_df: DataFrame, first_scoring_day: date) -> DataFrame:
    """Train on days before ``first_scoring_day`` and score device-place pairs from that day on.

    The employee flag is used only for ``label``, never as a feature, so a pair's flags in the
    scoring period cannot leak into its ``score``.
    """
    examples_df = materialize(_build_labelled_features(visits_df, first_scoring_day))
    score = _fit_logistic_regression(examples_df.filter("is_training"))
    return examples_df.filter(~col("is_training")).select(
        "uid", "poi_hash", "label", score.alias("score")
    )


def _build_labelled_features(
    visits_df: DataFrame, first_scoring_day: date
) -> DataFrame:
    """Build the label and features per device-place pair and period (training or scoring)."""
    hour = col("hour")
    is_training = (col("visit_day") < date_literal(first_scoring_day)).alias(
        "is_training"
    )
    return (
        filter_identified_rows(parse_visit_hours(visits_df, countries=None))
        .groupBy("uid", "poi_hash", "visit_day")
        .agg(
            bit_count(hour_mask(hour)).alias("hours"),
            bit_count(hour_mask(when(col("is_open") == 0, hour))).alias("closed_hours"),
            bool_or(col("is_employee") == 1).alias("is_flagged"),
        )
        .groupBy("uid", "poi_hash", is_training)
        .agg(
            is_true(bool_or("is_flagged")).cast("int").alias("label"),
            *sum_columns("hours", "closed_hours"),
            row_count("days"),
            count_if(col("hours") >= SHIFT_HOURS).alias("long_days"),
            F.max("hours").alias("longest_day"),
        )
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression on log1p features and return the employee probability column.

    The features are small counts, so the examples aggregate into a few weighted rows and training
    iterations never scan the full dataset. If either class is missing, rank by hours alone.
    """
    weighted_df = materialize(
        training_df.groupBy("label", *_FEATURES).agg(row_count("weight"))
    )
    if weighted_df.select("label").distinct().count() < 2:
        _LOGGER.warning(
            "The training days lack staff or shoppers; ranking by hours without a model."
        )
        return col("hours") / (col("hours") + SHIFT_HOURS)

    log_features = {name: log1p(name) for name in _FEATURES}
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    model = regression.fit(assembler.transform(weighted_df.withColumns(log_features)))
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, log_features.values())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
