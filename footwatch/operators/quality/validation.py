"""Row-level validation of incoming data. Values are checked as is, without trimming or cleansing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, concat_ws, when

from footwatch.functions.conditions import is_false_or_null, first_match
from footwatch.functions.dates import day_of_hour, parse_day

ACCEPTED = "accepted"


def validate_visits(visits: DataFrame) -> DataFrame:
    """Add ``visit_day`` and ``outcome``, which is the first failed check or ``ACCEPTED``."""
    checks = {
        "bad_hour": col("visit_day").isNotNull(),
        "bad_country": col("country").rlike(r"\A[a-z]{2}\z"),
        "bad_flag": col("is_employee").isin(0, 1) & col("is_open").isin(0, 1),
        "no_proximity": col("proximity_mode").isNotNull(),
        "no_publisher": array_max("pub_id").isNotNull(),
    }
    outcome = first_match(
        {reason: is_false_or_null(check) for reason, check in checks.items()}, ACCEPTED
    )
    visits_with_day = visits.withColumn("visit_day", day_of_hour(col("hour_local")))
    return visits_with_day.withColumn("outcome", outcome)


def validate_feed(df: DataFrame) -> DataFrame:
    """Add ``visit_day`` and ``faults``, a comma-separated list of all failed checks."""
    checks = {
        "bad_date": col("visit_day").isNotNull(),
        "no_campaign": col("campaign_id").isNotNull(),
        "no_adgroup": col("adgroup_id").isNotNull(),
        "bad_publisher": col("publisher_id").rlike(r"\A(?:0|[1-9][0-9]*)\z"),
        "no_exposure": col("exposure_type").isNotNull(),
        "no_lag": col("lag_bucket_id").isNotNull(),
        "bad_visit": col("visit") >= 0,
    }
    failed_checks = concat_ws(
        ",",
        *(when(is_false_or_null(check), reason) for reason, check in checks.items()),
    )
    return df.withColumn("visit_day", parse_day(col("visit_date"))).withColumn(
        "faults", failed_checks
    )
