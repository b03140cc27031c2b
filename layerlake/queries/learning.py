"""Jobs that train a model, save it and score every row."""

from pyspark.sql import DataFrame, SparkSession

from layerlake.functions.measures import is_finite_position
from layerlake.models import condition, territories, valuation
from layerlake.models.store import load_model, save_model, save_metrics
from layerlake.operators.assets import inspections_to_visits
from layerlake.operators.execution import checkpointed
from layerlake.queries import inputs
from layerlake.session import new_scratch_path


def crew_territories(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster current assets by location into 12 compact maintenance territories."""
    assets_df = inputs.read_current_assets(spark, data_dir).select("objectid", "x", "y")
    points_df = checkpointed(assets_df.filter(is_finite_position()))
    centroids = territories.fit_centroids(points_df, 12, seed)
    territories.save_centroids(spark, centroids, new_scratch_path(spark, "territories"))
    return territories.assign_territories(points_df, centroids).drop("x", "y")


def predict_poor_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inspection's risk of a poor rating, training on visits before August 2024."""
    visits_df = inspections_to_visits(inputs.read_current_inspections(spark, data_dir))
    history_df = inputs.read_asset_history(spark, data_dir)
    examples_df = checkpointed(
        condition.build_visit_examples(visits_df, history_df, "2024-08-01T00:00:00Z")
    )
    model_dir = new_scratch_path(spark, "condition")
    save_model(condition.fit_risk_model(examples_df), model_dir)
    scored_df = condition.with_risk(examples_df, load_model(model_dir))
    save_metrics(spark, condition.evaluate_risk_model(scored_df), model_dir)
    return scored_df.select("inspection_id", "poor", "held_out", "risk")


def estimate_asset_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each register asset's value, training on records created before June 2022."""
    assets_df = inputs.read_register_records(spark, data_dir).filter("obtype = 'A'")
    examples_df = checkpointed(
        valuation.build_value_examples(assets_df, "2022-06-01T00:00:00Z")
    )
    model_dir = new_scratch_path(spark, "valuation")
    save_model(valuation.fit_value_model(examples_df), model_dir)
    scored_df = valuation.with_estimate(examples_df, load_model(model_dir))
    save_metrics(spark, valuation.evaluate_estimates(scored_df), model_dir)
    return scored_df.select("code", "known_value", "held_out", "estimate")
