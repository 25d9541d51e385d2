"""Predict which orders will be revised, so they can be refetched without reloading the full history.

The model is a logistic regression on a few categorical features of an order's first delivery. It is
trained on counts per feature combination and label. The counts are exact integers and the number of
combinations doesn't grow with order volume, so fitting is cheap and deterministic.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, log10, log2, struct

from feedloom.functions.dates import received_before
from feedloom.operators.dedup import keep_first
from feedloom.operators.nesting import count_non_null_elements
from feedloom.workspace import stage

FEATURES = ("priority", "state", "lines_class", "amount_class")

# Precision of the Gaussian prior on each weight (L2 regularization). Shrinks rare categories toward the mean.
_PRIOR_PRECISION = 2.0
_HASHED_FEATURES = 4_096
_COMBINATIONS_PER_TASK = 1_000_000


def first_deliveries(orders: DataFrame) -> DataFrame:
    """Return the features and arrival time of each order's first delivery, and whether it was later revised."""
    amount = col("total_amount")
    features_df = orders.filter(isnotnull("order_id")).select(
        "order_id",
        "seq",
        "received_at",
        struct("state", "total_amount").alias("version"),
        "customer.terms.priority",
        "state",
        floor(log2(count_non_null_elements("products"))).alias("lines_class"),
        floor(log10(F.abs(amount) + 1)).alias("amount_class"),
    )
    labeled = keep_first(
        features_df, ["order_id"], revised=F.min("version") != F.max("version")
    )
    return labeled.drop("seq", "version")


def revision_risk(orders: DataFrame, train_before: date, model_path: str) -> DataFrame:
    """Train on orders first received before ``train_before`` and score the rest with a ``risk`` from 0 to 1.

    The model is saved to ``model_path``. If the training set lacks either class, no model is fitted and
    every scored order gets the smoothed base rate.
    """
    labeled = stage(first_deliveries(orders), "first-deliveries")
    scoring_df = labeled.filter(~received_before(train_before))
    counts = stage(
        labeled.filter(received_before(train_before))
        .groupBy(*FEATURES, "revised")
        .count(),
        "training",
    )
    n_combinations, n_orders, n_revised = counts.selectExpr(
        "count(*)", "nvl(sum(count), 0)", "nvl(sum(count) FILTER (WHERE revised), 0)"
    ).first()
    if n_revised in (0, n_orders):
        return scoring_df.select(
            "order_id", "revised", lit((n_revised + 0.5) / (n_orders + 1)).alias("risk")
        )

    encoder = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        outputCol="features",
    )
    # Fixed partitioning and row order make the floating-point sums in the fit reproducible.
    partitioned = counts.repartition(
        n_combinations // _COMBINATIONS_PER_TASK + 1, *FEATURES
    )
    train = partitioned.sortWithinPartitions(*FEATURES, "revised").withColumn(
        "label", col("revised").cast("double")
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / n_orders,
        standardization=False,
        maxIter=30,
        tol=1e-5,
    ).fit(encoder.transform(train))
    # Save and reload the model to drop its training summary, which can't be serialized to executors.
    model.write().overwrite().save(model_path)
    model = LogisticRegressionModel.load(model_path)
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(encoder.transform(scoring_df)).select(
        "order_id", "revised", risk.alias("risk")
    )
