"""Predict the probability that an answer to the consent notice is an acceptance.

A logistic regression uses four historical acceptance features: the domain's all-time and recent
rates, the country's rate and the user's rate. Features use only days before the answer's own, which
avoids leakage and matches the data available at scoring time.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, when

from assentry.functions.times import arrival_day
from assentry.operators.clean import clean_events
from assentry.schemas import CONSENT_GIVEN
from assentry.workspace import materialize

# Smoothing pseudo-counts: a key needs many more answers than this for its history to count fully.
_PRIOR_COUNTS = {"domain": 10, "user_country": 30, "user_id": 2}
_RECENT_DAYS = 5
_REGULARISATION = 0.01
_DEFAULT_PROBABILITY = 0.5


def consent_propensity(raw: DataFrame, held_out_days: int = 5) -> DataFrame:
    """Hold out the last days with answers, train on the rest, and score each held-out answer."""
    answers = materialize(
        clean_events(raw, [CONSENT_GIVEN]).select(
            "datehour",
            "event_id",
            arrival_day(),
            *_PRIOR_COUNTS,
            col("user_consent").alias("label"),
        )
    )
    daily_counts = sorted(
        answers.groupBy("day").agg(F.count("*"), F.sum("label")).collect()
    )
    is_held_out = col("day").isin([day for day, _, _ in daily_counts[-held_out_days:]])
    num_train = sum(count for _, count, _ in daily_counts[:-held_out_days])
    num_accepted = sum(count for _, _, count in daily_counts[:-held_out_days])

    if 0 < num_accepted < num_train:
        residuals = answers.withColumn(
            "surprise", when(~is_held_out, col("label") - num_accepted / num_train)
        )
        examples = materialize(_with_features(residuals))
        test_df = examples.filter(is_held_out)
        probability = _fit_model(examples.filter(~is_held_out))
    else:
        test_df = answers.filter(is_held_out)
        probability = lit(
            num_accepted / num_train if num_train else _DEFAULT_PROBABILITY
        )
    return test_df.select(
        "datehour", "event_id", "label", probability.alias("probability")
    )


def _fit_model(train_df: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression over ``features``."""
    vectors = train_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=_REGULARISATION).fit(vectors)
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _with_features(answers: DataFrame) -> DataFrame:
    feature_specs = {
        key: {f"{key}_record": Window.unboundedPreceding} for key in _PRIOR_COUNTS
    }
    feature_specs["domain"]["recent_record"] = -_RECENT_DAYS
    examples = answers
    for key, lookbacks in feature_specs.items():
        examples = examples.join(
            _compute_historical_lift(answers, key, lookbacks), [key, "day"], "left"
        )
    features = [
        coalesce(name, lit(0.0))
        for lookbacks in feature_specs.values()
        for name in lookbacks
    ]
    return examples.select(
        "datehour", "event_id", "day", "label", array(*features).alias("features")
    )


def _compute_historical_lift(
    answers: DataFrame, key: str, lookbacks: Mapping[str, int]
) -> DataFrame:
    """Return, per key and day, the smoothed acceptance lift over the base rate on earlier days."""
    daily_df = (
        answers.filter(col(key).isNotNull())
        .groupBy(key, "day")
        .agg(F.sum("surprise").alias("surprise"), F.count("surprise").alias("known"))
    )
    by_day = Window.partitionBy(key).orderBy("day")
    # All held-out days share the index that follows the last training day.
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    indexed_df = daily_df.withColumn("place", F.count("surprise").over(earlier_days))
    lift_columns = []
    for name, start in lookbacks.items():
        window = Window.partitionBy(key).orderBy("place").rangeBetween(start, -1)
        smoothed_count = F.sum("known").over(window) + _PRIOR_COUNTS[key]
        lift_columns.append(
            (F.sum("surprise").over(window) / smoothed_count).alias(name)
        )
    return indexed_df.select(key, "day", *lift_columns)
