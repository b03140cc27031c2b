"""Logistic regression for the probability that a visit finds an asset in poor condition.

The only features are the asset's age at the time of the visit, its type and its material.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds

from layerlake.functions.casts import epoch_ms_to_timestamp
from layerlake.functions.expressions import text_literal
from layerlake.operators.assets import with_asset_as_of

logger = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = ["material", "class", "category", "subcategory", "historic"]
_FEATURE_COLUMNS = ["decades", "age_unknown", *_CATEGORICAL_FEATURES]

# Greater ages are treated as an error in the commissioning or inspection date.
_MAX_AGE_DECADES = 15

# Rounding keeps the number of distinct risk scores small enough to collect on the driver.
_RISK_DECIMALS = 6
_MAX_ITERATIONS = 200


def build_visit_examples(
    visits: DataFrame, bronze_assets: DataFrame, hold_out_from: str
) -> DataFrame:
    """Return one row per visit with the features, the ``poor`` label and a ``held_out`` flag."""
    joined_df = with_asset_as_of(
        visits, bronze_assets, "commiss", *_CATEGORICAL_FEATURES, or_earliest=True
    )
    age_seconds = unix_seconds("inspected_at") - unix_seconds(
        epoch_ms_to_timestamp(col("asset.commiss"))
    )
    is_valid_age = f"age BETWEEN -1 AND {_MAX_AGE_DECADES}"
    return joined_df.withColumn("age", age_seconds / (3652.5 * 86400)).selectExpr(
        "inspection_id",
        """CASE WHEN lower(trim(rating)) = 'poor' THEN true
            WHEN lower(trim(rating)) IN ('fair', 'good', 'excellent') THEN false END AS poor""",
        f"coalesce(inspected_at >= timestamp({text_literal(hold_out_from)}), false) AS held_out",
        f"if({is_valid_age}, greatest(age, 0d), 0d) AS decades",
        f"if({is_valid_age}, 0d, 1d) AS age_unknown",
        *(
            f"lower(trim(asset.{feature})) AS {feature}"
            for feature in _CATEGORICAL_FEATURES
        ),
    )


def fit_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit the model on the labelled examples that are not held out."""
    train_df = examples.filter("poor IS NOT NULL AND NOT held_out").selectExpr(
        *_FEATURE_COLUMNS, "double(poor) AS label"
    )
    # One pseudo-observation per label keeps the risk away from 0 and 1 on small training sets.
    prior_df = examples.sparkSession.sql(
        "VALUES (0d, 1d, 0d), (0d, 1d, 1d) AS prior(decades, age_unknown, label)"
    )
    # Feature hashing needs no pass to build a vocabulary, and handles unseen and null values.
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=4096
    )
    reg_param = 2 / (train_df.count() + 20)
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(
        hasher.transform(train_df.unionByName(prior_df, allowMissingColumns=True))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning(
            "The condition model did not converge in %d steps.", _MAX_ITERATIONS
        )
    return PipelineModel([hasher, model])


def with_risk(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the predicted probability of poor condition."""
    risk = F.round(vector_to_array(col("probability"))[1], _RISK_DECIMALS).alias("risk")
    return model.transform(examples).select(*examples.columns, risk)


def evaluate_risk_model(scored_df: DataFrame) -> dict[str, float | None]:
    """Log and return evaluation metrics for the labelled held-out visits."""
    buckets = sorted(
        scored_df.filter("held_out AND poor IS NOT NULL")
        .groupBy(expr("risk AS step"))
        .agg(
            expr("count_if(poor) AS poor"),
            expr("count_if(NOT poor) AS sound"),
            expr("sum(risk) AS risk"),
        )
        .collect()
    )
    positives = sum(bucket.poor for bucket in buckets)
    negatives = 0
    concordant_pairs = 0.0
    for bucket in buckets:
        concordant_pairs += bucket.poor * (negatives + bucket.sound / 2)
        negatives += bucket.sound
    num_visits = positives + negatives
    metrics = {
        "visits": num_visits,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "poor_share": positives / num_visits if num_visits else None,
        "mean_risk": (
            sum(bucket.risk for bucket in buckets) / num_visits if num_visits else None
        ),
    }
    logger.info("Condition model on held-out visits: %s", metrics)
    return metrics
