"""Predict churn among recently active users.

A logistic regression is trained on user features as of one and two windows ago. Each example is
labelled as churned if the user rated nothing in the following window.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    unix_date,
    when,
)

from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import date_of
from reelmart.jobs import job
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize

WINDOW_DAYS = 180
TRAINING_WINDOWS = 2
_MIN_EXAMPLES = 50


def _build_user_features(
    ratings: DataFrame, as_of_day: int, window_days: int
) -> DataFrame:
    """Build features and a churn label for each user and window in which they were active.

    Each window ends ``spans_ago`` windows before ``as_of_day`` (days since the Unix epoch). To
    avoid leakage, ``features`` excludes activity after the end of the window.
    """
    user_days = ratings.select(
        "user_id", unix_date(date_of("rated_at")).alias("day")
    ).distinct()
    window_offset = explode(sequence(lit(0), lit(TRAINING_WINDOWS)))
    days_ago = as_of_day - window_days * col("spans_ago") - col("day")
    recency = when(days_ago >= 0, days_ago)
    features = [
        *(
            log1p(count_if(recency < scale * window_days))
            for scale in (1 / 6, 1 / 2, 1, 2, 4)
        ),
        sqrt(F.min(recency)),
        log1p(least(F.max(recency), lit(4 * window_days))),
    ]
    grouped = user_days.withColumn("spans_ago", window_offset).groupBy(
        "user_id", "spans_ago"
    )
    return grouped.agg(
        count_if(recency < window_days).alias("active_days"),
        (count_if(days_ago.between(-window_days, -1)) == 0).alias("lapsed"),
        array(*features).alias("features"),
    ).where("active_days > 0")


def _fit_churn_risk(examples: DataFrame) -> Column:
    """Fit a logistic regression and return churn probability as an expression over ``features``."""
    vectors = array_to_vector(col("features")).alias("features")
    labelled = examples.select(vectors, col("lapsed").cast("double").alias("label"))
    model = LogisticRegression(maxIter=25, regParam=0.01).fit(labelled)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        col("features")[i] * weight for i, weight in weights
    )
    return 1 / (1 + exp(-log_odds))


def predict_churn(
    ratings: DataFrame, held_out_days: int = 0, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Predict next-window churn ``risk`` for each user active in the last ``window_days``.

    The last ``held_out_days`` are excluded from training and scoring; ``lapsed`` is true if the
    user was inactive on all held-out days within the next window. With insufficient training data,
    every user gets the smoothed historical churn rate.
    """
    ratings = ratings.where(all_not_null("user_id", "rated_at"))
    (last_day,) = ratings.agg(unix_date(date_of(F.max("rated_at")))).first()
    as_of_day = (last_day or 0) - held_out_days
    features = materialize(
        _build_user_features(ratings, as_of_day, window_days), "user-states"
    )
    examples = features.where("spans_ago > 0")
    n_examples, n_churned = examples.agg(count("*"), count_if("lapsed")).first()
    can_train = n_examples >= _MIN_EXAMPLES and 0 < n_churned < n_examples
    risk = (
        _fit_churn_risk(examples)
        if can_train
        else lit((n_churned + 1) / (n_examples + 2))
    )
    active_users = features.where("spans_ago = 0")
    return active_users.select("user_id", "active_days", "lapsed", risk.alias("risk"))


@job
def lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict user churn and report it alongside actual churn in the held-out last 180 days."""
    return predict_churn(
        open_tables(spark, data_dir).ratings, held_out_days=WINDOW_DAYS
    )
