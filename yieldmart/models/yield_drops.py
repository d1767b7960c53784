"""Logistic regression that predicts whether a pool's yield will drop sharply over the forecast horizon.

Yields revert to the pool's historical mean, and reward incentives expire. The features capture both
effects using only the pool's own history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    tanh,
    try_divide,
)

from yieldmart.functions.values import MAX_APY, clamp
from yieldmart.operators.profiling import figures
from yieldmart.operators.series import (
    value_at_day_offset,
    cumulative_pool_window,
    trailing_mean,
)

HORIZON_DAYS = 28
# A future yield below this fraction of the current yield is labelled as a drop.
DROP_RATIO_THRESHOLD = 0.8


def examples(closes: DataFrame) -> DataFrame:
    """Build ``features`` and the ``dropped`` label for each daily close with a positive, plausible APY."""
    has_valid_apy = (col("apy") > 0) & (col("apy") <= MAX_APY)
    labelled_df = closes.withColumn(
        "dropped",
        value_at_day_offset("apy", HORIZON_DAYS) < DROP_RATIO_THRESHOLD * col("apy"),
    )
    reward_share = clamp(try_divide("apy_reward", "apy"), 0, 1)
    valid_df = labelled_df.filter(has_valid_apy).withColumns(
        {"level": log("apy"), "reward_share": reward_share}
    )

    log_apy = col("level")
    cumulative_window = cumulative_pool_window()
    features_df = valid_df.withColumns(
        {
            "above_month": log_apy - trailing_mean(log_apy, HORIZON_DAYS),
            "above_usual": log_apy - avg(log_apy).over(cumulative_window),
            "spread": stddev_pop(log_apy).over(cumulative_window),
            "extra_reward_share": col("reward_share")
            - avg("reward_share").over(cumulative_window),
            "age": count("*").over(cumulative_window),
        }
    )
    features = array(
        tanh("above_month"),
        tanh("above_usual"),
        tanh(col("above_month") / (col("spread") + 0.1)),
        tanh("spread"),
        "reward_share",
        sqrt("reward_share"),
        "extra_reward_share",
        log1p("apy"),
        log("age"),
    )
    return features_df.select("pool_id", "day", "dropped", features.alias("features"))


def fit(labelled_df: DataFrame) -> Column:
    """Fit the model and return the drop probability as a column expression over ``features``.

    Falls back to the Laplace-smoothed drop rate unless the training data contains both classes.
    """
    counts = figures(labelled_df, examples=count("*"), drops=count_if("dropped"))
    if counts["drops"] in (0, counts["examples"]):
        return lit((counts["drops"] + 1) / (counts["examples"] + 2))
    training_df = labelled_df.select(
        array_to_vector(col("features")), col("dropped").cast("double")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
        training_df.toDF("features", "label")
    )
    terms = [
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def fit_and_score(
    examples_df: DataFrame, cutoff_date: date, scoring_days: int
) -> DataFrame:
    """Predict the drop ``probability`` for examples in the ``scoring_days`` days after ``cutoff_date``.

    To avoid label leakage, training uses only examples whose label was known by the cutoff.
    """
    is_label_known = col("dropped").isNotNull() & (
        col("day") <= cutoff_date - timedelta(days=HORIZON_DAYS)
    )
    scoring_df = examples_df.filter(
        datediff("day", lit(cutoff_date)).between(1, scoring_days)
    )
    return scoring_df.select(
        "pool_id",
        "day",
        "dropped",
        fit(examples_df.filter(is_label_known)).alias("probability"),
    )
