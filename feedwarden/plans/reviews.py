"""Metrics for monitoring product reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.columns import finite_or_null, utc_date
from feedwarden.operators.analyzers import (
    Completeness,
    Compliance,
    Correlation,
    Mean,
    Size,
)
from feedwarden.operators.metrics import analyze_wide, value_or_null

RATING_METRICS = {
    "id_completeness": Completeness("review_id"),
    "mean_rating": Mean("star_rating"),
    "top_share": Compliance("top star_rating", "star_rating >= 4.0"),
}
VOTE_METRICS = {
    "votes_rating_corr": Correlation("total_votes", "star_rating"),
    "votes_helpful_corr": Correlation("total_votes", "helpful_votes"),
}
_LATE_ARRIVAL_METRIC = Compliance(
    "over a day late", "unix_micros(received_at) - unix_micros(posted_at) > 864e8"
)


def with_finite_ratings(reviews: DataFrame) -> DataFrame:
    """Replace NaN and infinite ratings with null so they don't propagate into the mean."""
    return reviews.withColumn("star_rating", finite_or_null(F.col("star_rating")))


def product_metrics(reviews: DataFrame) -> DataFrame:
    """Return ``row_count``, rating and vote metrics per product. Undefined metrics are null."""
    analyzers = RATING_METRICS | VOTE_METRICS
    cleaned_df = with_finite_ratings(reviews)
    metrics_df = analyze_wide(cleaned_df, {"size": Size(), **analyzers}, ["product_id"])
    return metrics_df.select(
        "product_id",
        F.col("size.measured_rows").alias("row_count"),
        *(value_or_null(name).alias(name) for name in analyzers),
    )


def daily_metrics(reviews: DataFrame) -> DataFrame:
    """Return rating metrics and the total and late-arriving row counts per UTC posting date."""
    dated_reviews = with_finite_ratings(reviews).withColumn(
        "posted_day", utc_date(F.col("posted_at"))
    )
    return analyze_wide(
        dated_reviews, {"late": _LATE_ARRIVAL_METRIC, **RATING_METRICS}, ["posted_day"]
    ).select(
        "posted_day",
        F.col("late.measured_rows").alias("row_count"),
        F.col("late.matching_rows").alias("late_rows"),
        *(value_or_null(name).alias(name) for name in RATING_METRICS),
    )
