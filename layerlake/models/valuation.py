"""Log-linear regression for the value of an asset in the register.

Type, material and age each have a multiplicative effect on the value. Outliers such as a misplaced
decimal point would skew a least-squares fit, so the model is iteratively refitted with those rows
down-weighted.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from layerlake.functions.expressions import text_literal

logger = logging.getLogger(__name__)

_INPUTS = {
    "decades": "if(yearbuilt BETWEEN 1800 AND 2200, (yearbuilt - 2000) / 10d, 0d)",
    "category": "upper(trim(coalesce(category, categorydesc)))",
    "subcategory": "upper(trim(subcategory))",
    "class": "upper(trim(coalesce(class, classdesc)))",
    "material": "upper(trim(asset_type))",
}

# A row with a log-scale residual of this size gets half weight in the next fit.
_TYPICAL_ERROR = 0.3
_NUM_FITS = 3


def build_value_examples(records: DataFrame, hold_out_from: str) -> DataFrame:
    """Return one row per record with the features, ``known_value`` and a ``held_out`` flag."""
    return records.selectExpr(
        "code",
        "if(asset_value > 0, asset_value, NULL) AS known_value",
        f"coalesce(created >= timestamp({text_literal(hold_out_from)}), false) AS held_out",
        *(f"{expr} AS {name}" for name, expr in _INPUTS.items()),
    )


def fit_value_model(examples: DataFrame) -> PipelineModel:
    """Fit the model on the examples that have a known value and are not held out."""
    train_df = examples.filter("known_value IS NOT NULL AND NOT held_out").selectExpr(
        *_INPUTS, "ln(known_value) AS label", "1d AS trust"
    )
    # If the training set is empty, this row with near-zero weight makes every estimate 1.
    prior_df = examples.sparkSession.sql(
        "VALUES (0d, 0d, 1e-9d) AS prior(decades, label, trust)"
    )
    hasher = FeatureHasher(
        inputCols=list(_INPUTS), outputCol="features", numFeatures=512
    )
    features_df = hasher.transform(
        train_df.unionByName(prior_df, allowMissingColumns=True)
    )
    estimator = LinearRegression(
        weightCol="weight",
        regParam=0.1 / (train_df.count() + 10),
        standardization=False,
        solver="normal",
    )
    model = estimator.fit(features_df.selectExpr("*", "trust AS weight"))
    for _ in range(_NUM_FITS - 1):
        weight_expr = (
            f"trust / (1 + pow((label - prediction) / {_TYPICAL_ERROR}, 2)) AS weight"
        )
        model = estimator.fit(
            model.transform(features_df).selectExpr("features", "label", weight_expr)
        )
    return PipelineModel([hasher, model])


def with_estimate(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``estimate``, the predicted value, always positive and rounded to the nearest cent."""
    estimate_expr = "greatest(round(exp(prediction), 2), 0.01d) AS estimate"
    return model.transform(examples).selectExpr(*examples.columns, estimate_expr)


def evaluate_estimates(scored_df: DataFrame) -> dict[str, float | None]:
    """Log and return the median relative error on held-out examples with a known value."""
    error_expr = "abs(estimate - double(known_value)) / double(known_value)"
    holdout_df = scored_df.filter("held_out AND known_value IS NOT NULL")
    median_expr = f"percentile_approx({error_expr}, 0.5) AS median_error"
    metrics = holdout_df.selectExpr("count(*) AS assets", median_expr).first().asDict()
    logger.info("Value model on held-out assets: %s", metrics)
    return metrics
