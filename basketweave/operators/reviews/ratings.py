"""Predict star ratings with a baseline model of user and business biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.dates import year_of
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

MIN_STARS, MAX_STARS = 1.0, 5.0


@dataclass(frozen=True)
class RatingBiases:
    """The bias for each value of ``key``: the offset of its ratings from the expected rating."""

    key: str
    table: DataFrame
    n_rows: int

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add each row's bias to ``predicted``; null and unseen ids have zero bias."""
        joined = lookup_join(
            df, self.table, [self.key], "left", lookup_rows=self.n_rows
        )
        return joined.withColumn(
            "predicted", F.expr("predicted + coalesce(offset, 0)")
        ).drop("offset")


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor: ``stars = mean + business bias + user bias``."""

    mean: float
    businesses: RatingBiases
    users: RatingBiases

    @classmethod
    def fit(
        cls, reviews: DataFrame, shrinkage: float = 2.0, n_iterations: int = 2
    ) -> RatingModel:
        """Fit by alternating ridge regression; ``shrinkage`` acts as that many average ratings per id."""
        if n_iterations < 1:
            raise ValueError(f"sweeps must be positive, not {n_iterations}")
        pairs, n_ratings, star_sum = checkpoint_with_metrics(
            reviews.groupBy("user_id", "business_id").agg(
                F.expr("count(*) AS n"), F.expr("sum(stars) AS total")
            ),
            "sum(n)",
            "sum(total)",
        )
        mean = star_sum / n_ratings if n_ratings else (MIN_STARS + MAX_STARS) / 2
        pairs = pairs.withColumn("predicted", F.lit(mean))

        def fit_biases(key: str, predictions: DataFrame) -> RatingBiases:
            bias = F.expr(
                f"sum(total - n * predicted) / (sum(n) + {shrinkage}D) AS offset"
            )
            return RatingBiases(
                key,
                *checkpoint_with_count(
                    predictions.dropna(subset=key).groupBy(key).agg(bias)
                ),
            )

        user_biases = None
        for _ in range(n_iterations):
            business_biases = fit_biases(
                "business_id", user_biases.add_to(pairs) if user_biases else pairs
            )
            user_biases = fit_biases("user_id", business_biases.add_to(pairs))
        return cls(mean, business_biases, user_biases)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted``, clamped to the star range and rounded to hide differences due to summation order."""
        scored = self.users.add_to(
            self.businesses.add_to(reviews.withColumn("predicted", F.lit(self.mean)))
        )
        clamped_sql = f"least(greatest(predicted, {MIN_STARS}D), {MAX_STARS}D)"
        return scored.withColumn("predicted", F.expr(f"round({clamped_sql}, 6)"))


def backtest_ratings(reviews: DataFrame, from_year: int) -> DataFrame:
    """Train on reviews before ``from_year`` and return ``review_id, stars, predicted`` for that year onwards."""
    with_year = reviews.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        year_of("review_date").alias("year"),
    )
    valid_reviews = checkpoint(
        with_year.filter(f"stars BETWEEN {MIN_STARS} AND {MAX_STARS}").distinct()
    )
    model = RatingModel.fit(valid_reviews.filter(f"year < {from_year:d}"))
    return model.predict(valid_reviews.filter(f"year >= {from_year:d}")).select(
        "review_id", "stars", "predicted"
    )
