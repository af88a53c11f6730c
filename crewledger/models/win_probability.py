"""Predict engagement win probability with logistic regression trained on closed engagements.

The features are amount, duration and the historical win rates of the region, partner and account.
Categorical columns are target encoded rather than one-hot encoded, so the model has five
coefficients regardless of the number of partners and accounts.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    get,
    lit,
    log1p,
    months_between,
    pmod,
    when,
)

from crewledger.functions.numbers import or_zero, total
from crewledger.functions.text import normalize_text, blank_to_null
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.sources.workspace import materialize

# Pseudo-count that smooths each target encoding toward the overall win rate.
TARGET_ENCODING_SMOOTHING = 10
# Training rows use out-of-fold target encodings to avoid label leakage.
FOLDS = 5
REGULARIZATION = 0.01

_TARGET_ENCODED_COLUMNS = ("region", "primary_partner", "account_name")
_FEATURES = (
    "log_amount",
    "log_months",
    *(f"{column}_record" for column in _TARGET_ENCODED_COLUMNS),
)


def build_engagements(opportunities: DataFrame, test_from: date) -> DataFrame:
    """Return one row per named engagement, with its ``outcome``, ``split`` and attributes."""
    min_probability = F.min("probability")
    max_probability = F.max("probability")
    outcome = (
        when((min_probability == 100) & (max_probability == 100), "won")
        .when((min_probability == 0) & (max_probability == 0), "lost")
        .otherwise("open")
    )
    split = (
        when(outcome == "open", "score")
        .when(F.min("engagement_start") < test_from, "train")
        .otherwise("test")
    )
    duration_months = months_between(F.max("schedule_month"), F.min("schedule_month"))
    return (
        opportunities.dropna(subset=["engagement_name"])
        .groupBy("engagement_name")
        .agg(
            outcome.alias("outcome"),
            split.alias("split"),
            log1p(total(F.abs("schedule_amount"), "double")).alias("log_amount"),
            log1p(or_zero(duration_months)).alias("log_months"),
            *(
                F.max(normalize_text(blank_to_null(column))).alias(column)
                for column in _TARGET_ENCODED_COLUMNS
            ),
        )
    )


def predict_win_probabilities(opportunities: DataFrame, test_from: date) -> DataFrame:
    """Train on won and lost engagements starting before ``test_from`` and score all engagements."""
    df = materialize(build_engagements(opportunities, test_from), "engagements")
    is_train = col("split") == "train"
    n_train, n_wins = (
        df.filter(is_train).agg(count("*"), total(_win_label(), "long")).first()
    )
    win_rate = (n_wins + 1) / (n_train + 2)
    probability = lit(win_rate)
    if 0 < n_wins < n_train:
        df = materialize(
            _with_target_encodings(df, is_train, win_rate), "engagement-features"
        )
        probability = _fit(df.filter(is_train))
    return df.select(
        "engagement_name", "outcome", "split", probability.alias("win_probability")
    )


def compute_holdout_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or ``None`` unless both classes are present."""
    test_df = scored.filter(col("split") == "test").withColumn(
        "label", _win_label().cast("double")
    )
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(
        test_df
    )


def _win_label() -> Column:
    return (col("outcome") == "won").cast("int")


def _with_target_encodings(
    df: DataFrame, is_train: Column, win_rate: float
) -> DataFrame:
    """Add target encodings: each category's smoothed training win rate minus the overall rate."""
    fold_id = pmod(F.hash("engagement_name"), lit(FOLDS))
    df = base_df = df.withColumn("fold", when(is_train, fold_id).otherwise(FOLDS))
    train_df = df.filter(is_train)

    def encode_out_of_fold(held_out_fold: int) -> Column:
        label = when(col("fold") != held_out_fold, _win_label())
        excess_wins = or_zero(F.sum(label)) - win_rate * count(label)
        return excess_wins / (count(label) + TARGET_ENCODING_SMOOTHING)

    encodings_by_fold = array(*map(encode_out_of_fold, range(FOLDS + 1)))
    for column in _TARGET_ENCODED_COLUMNS:
        feature_name = f"{column}_record"
        encodings_df = train_df.groupBy(column).agg(
            encodings_by_fold.alias(feature_name)
        )
        df = lookup_join(
            df, encodings_df, [column], salts=compute_salts(base_df, [column])
        )
        df = df.withColumn(feature_name, or_zero(get(feature_name, "fold")))
    return df


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring stays in generated code.

    Coefficients are rounded to six decimals because their last digits depend on task order.
    """
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df.withColumn("label", _win_label()))
    model = LogisticRegression(regParam=REGULARIZATION).fit(features_df)
    bias, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    terms = (col(name) * weight for name, weight in zip(_FEATURES, weights))
    return 1 / (1 + exp(-sum(terms, lit(bias))))
