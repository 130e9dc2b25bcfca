"""Order-level prediction models.

Both are linear models over hashed features, so their size is independent of location and status
cardinality, and they handle unseen categories without failing. Each model is trained on orders
placed before a cutoff, saved, and then reloaded to score the later orders.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from ordertrail.defaults import HOLDOUT_START
from ordertrail.events.enrichment import read_orders_with_location, with_totals
from ordertrail.events.rules import LOW_SCORE_THRESHOLD, has_valid_score
from ordertrail.folders import output_folder
from ordertrail.functions.times import days_between, timestamp_literal
from ordertrail.operators.frames import checkpoint
from ordertrail.schemas import DELIVERY_TIME, DOUBLE, PURCHASE_TIME, SHIPPING_TIME
from ordertrail.sources.exports import read_export

log = logging.getLogger(__name__)

# Longer delivery times are treated as data errors.
MAX_DELIVERY_DAYS = 180

_NUM_FEATURES = 512


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HOLDOUT_START,
) -> DataFrame:
    """Predict days to delivery for orders placed from `cutoff` on, using purchase-time features.

    Logs the mean absolute error of the model and of a training-median baseline. If there is no
    training data, no model is saved and every prediction is 0.
    """
    days = days_between(PURCHASE_TIME, DELIVERY_TIME)
    orders = _read_orders(spark, data_dir, cutoff).withColumn(
        "actual_days", when(days.between(0, MAX_DELIVERY_DAYS), days)
    )
    examples = _with_features(orders, _purchase_features(), "actual_days")
    train_df = examples.filter(col("is_training") & col("actual_days").isNotNull())
    if train_df.isEmpty():
        return _fallback_predictions(
            examples, "actual_days", lit(0.0).alias("predicted_days")
        )

    # Log-transform the label to predict the typical time, which a few long delays do not skew.
    regression = LinearRegression(solver="normal", regParam=1e-3)
    path = _model_path(spark, out_dir, "delivery_days_model")
    regression.fit(train_df.withColumn("label", log1p("actual_days"))).save(path)

    predicted = _clip(expm1("prediction"), MAX_DELIVERY_DAYS).alias("predicted_days")
    scored = LinearRegressionModel.load(path).transform(
        examples.filter(~col("is_training"))
    )
    result = scored.select("order_id", "actual_days", predicted)

    median = train_df.agg(percentile_approx("actual_days", 0.5)).scalar()
    errors = result.withColumn("baseline_days", median).agg(
        avg(F.abs(col("predicted_days") - col("actual_days"))),
        avg(F.abs(col("baseline_days") - col("actual_days"))),
    )
    log.info("%s: mean absolute error %s days, baseline %s days", path, *errors.first())
    return result


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HOLDOUT_START,
    patience_days: int = 45,
) -> DataFrame:
    """Predict the low-review probability of orders placed from `cutoff` on, using lifecycle data.

    Wait times are capped at `patience_days`. Logs the area under the ROC curve for reviewed
    orders. If there is no training data, no model is saved and every probability is 0.5.
    """
    review_labels = (
        read_export(spark, data_dir, "order_reviews")
        .filter(has_valid_score())
        .groupBy("order_id")
        .agg((F.min("review_score") <= LOW_SCORE_THRESHOLD).alias("is_low"))
    )
    orders = _read_orders(spark, data_dir, cutoff).join(
        review_labels, "order_id", "left"
    )
    features = _purchase_features() | _lifecycle_features(patience_days)
    examples = _with_features(orders, features, "is_low")
    label = col("is_low").cast(DOUBLE)
    train_df = examples.filter(col("is_training") & label.isNotNull())
    if train_df.isEmpty():
        return _fallback_predictions(
            examples, "is_low", lit(0.5).alias("low_probability")
        )

    regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    path = _model_path(spark, out_dir, "low_review_model")
    regression.fit(train_df.withColumn("label", label)).save(path)

    scored = LogisticRegressionModel.load(path).transform(
        examples.filter(~col("is_training"))
    )
    probability = vector_to_array(col("probability"))[1].alias("low_probability")
    result = scored.select("order_id", "is_low", probability)

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="low_probability")
    auc = evaluator.evaluate(
        result.withColumn("label", label).filter(label.isNotNull())
    )
    log.info("%s: area under the ROC curve %.3f", path, auc)
    return result


def _read_orders(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    orders = read_orders_with_location(spark, data_dir).filter(
        col(PURCHASE_TIME).isNotNull()
    )
    return with_totals(orders, read_export(spark, data_dir, "order_items")).withColumn(
        "is_training", col(PURCHASE_TIME) < timestamp_literal(cutoff)
    )


def _purchase_features() -> dict[str, Column]:
    state = coalesce("customer_state", lit(""))
    return {
        # Hash under two names so states remain distinguishable after a hash collision.
        "state": state,
        "state_again": state,
        "lines": _clipped_log1p(col("item_count")),
        "value": _clipped_log1p(col("order_value")),
        "freight_per_line": _clipped_log1p(try_divide("freight_value", "item_count")),
    }


def _lifecycle_features(patience_days: int) -> dict[str, Column]:
    delivery_days = _clip(days_between(PURCHASE_TIME, DELIVERY_TIME), patience_days)
    return {
        "status": col("order_status"),
        "unshipped": isnull(SHIPPING_TIME).cast(DOUBLE),
        "undelivered": isnull(DELIVERY_TIME).cast(DOUBLE),
        "days_to_ship": _clip(
            days_between(PURCHASE_TIME, SHIPPING_TIME), patience_days
        ),
        "days_to_deliver": delivery_days,
        "log_days_to_deliver": log1p(delivery_days),
    }


def _with_features(
    orders: DataFrame, features: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Build the hashed `features` vector, checkpointing the inputs so upstream joins run once."""
    inputs = orders.withColumns(features).select(
        "order_id", "is_training", label_col, *features
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(checkpoint(inputs))


def _fallback_predictions(
    examples: DataFrame, label_col: str, prediction: Column
) -> DataFrame:
    """Return holdout orders with a default prediction when there is no labeled training data."""
    log.warning(
        "no model was trained, since no earlier order has a known %s", label_col
    )
    return examples.filter(~col("is_training")).select(
        "order_id", label_col, prediction
    )


def _model_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return a timestamped path for this training run, so earlier models are not overwritten."""
    return f"{output_folder(spark, out_dir)}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _clip(value: Column, upper_bound: int) -> Column:
    """Clip a value to the range from 0 to `upper_bound`. Null becomes 0."""
    return least(greatest(value, lit(0.0)), lit(float(upper_bound)))


def _clipped_log1p(value: Column) -> Column:
    return log1p(greatest(value, lit(0.0)))
