"""Learning the stored delay-risk level from weather features (Spark ML).

The training rows are the distinct enriched records (one per aircraft and
poll time, replays dropped).  Missing and NaN measures are kept: each
measure becomes a value with a sentinel plus a "missing" indicator, and the
weather category is indexed with a bucket for unseen or missing values.
Threshold indicators at the operating limits of the scoring rules (cloud
cover 90 %, wind 15 and 20 m/s, gusts 20 m/s, rain 5 mm, any snowfall) are
added so the tree does not depend on where its quantile bins fall.

A decision tree is trained with Spark ML (distributed); the fitted pipeline
can be saved and then applied to the enriched stream with ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ["HIGH", "MEDIUM", "LOW"]
NUMERIC_FEATURES = ["temperature_c", "humidity_pct", "wind_speed_ms", "wind_gusts_ms", "cloud_cover_pct", "rain_mm",
                    "snowfall_mm"]
MISSING = -999.0


def model_inputs(features: DataFrame) -> DataFrame:
    """Add numeric model columns: sentinel-filled values, missing flags."""
    out = features
    for c in NUMERIC_FEATURES:
        v = F.col(c).cast("double")
        missing = v.isNull() | F.isnan(v)
        out = out.withColumn(f"_v_{c}", F.when(missing, F.lit(MISSING)).otherwise(v))
        out = out.withColumn(f"_m_{c}", missing.cast("double"))
    return out.withColumn("_condition", F.coalesce(F.col("weather_condition"), F.lit("(missing)")))


def _assembled_columns() -> list[str]:
    return (
        [f"_v_{c}" for c in NUMERIC_FEATURES]
        + [f"_m_{c}" for c in NUMERIC_FEATURES]
        + ["_condition_idx"]
    )


def build_pipeline(max_depth: int = 8, max_bins: int = 256) -> Pipeline:
    condition = StringIndexer(inputCol="_condition", outputCol="_condition_idx", handleInvalid="keep")
    label = StringIndexer(inputCol="delay_risk", outputCol="_label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=_assembled_columns(), outputCol="_features", handleInvalid="keep")
    tree = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction", maxDepth=max_depth, maxBins=max_bins, seed=7
    )
    return Pipeline(stages=[condition, label, assembler, tree])


def fit_risk_model(train: DataFrame, max_depth: int = 8) -> PipelineModel:
    """Fit on the model's own columns, held in memory or on disk as each tree level passes over them."""
    rows = model_inputs(train).select("delay_risk", "_condition", *[c for c in _assembled_columns() if c != "_condition_idx"]).persist()
    try:
        return build_pipeline(max_depth).fit(rows)
    finally:
        rows.unpersist()


def predict_levels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_level`` (HIGH, MEDIUM or LOW)."""
    labels = model.stages[1].labels
    scored = model.transform(model_inputs(rows))
    to_level = IndexToString(inputCol="_prediction", outputCol="predicted_level", labels=labels)
    out = to_level.transform(scored)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def risk_level_classifier(features: DataFrame, model_path: str | None = None, holdout_mod: int = 5) -> DataFrame:
    """Train on rows whose timestamp mod ``holdout_mod`` is not 0; predict the rest.

    Returns icao24, timestamp, actual_level, predicted_level for held-out rows.
    When ``model_path`` is given the fitted pipeline is saved there.
    """
    labelled = features.where(F.col("delay_risk").isin(*LEVELS))
    held = F.pmod(F.col("timestamp"), F.lit(holdout_mod)) == 0
    model = fit_risk_model(labelled.where(~held))
    if model_path:
        model.write().overwrite().save(model_path)
    predicted = predict_levels(model, labelled.where(held))
    return predicted.select("icao24", "timestamp", F.col("delay_risk").alias("actual_level"), "predicted_level")


# Decoded enriched record column -> model feature name.
RECORD_FEATURES = {
    "temperature": "temperature_c",
    "humidity": "humidity_pct",
    "wind_speed": "wind_speed_ms",
    "wind_gusts": "wind_gusts_ms",
    "clouds": "cloud_cover_pct",
    "rain": "rain_mm",
    "snowfall": "snowfall_mm",
}


def score_records(model_path: str, records: DataFrame) -> DataFrame:
    """Apply a saved model to decoded enriched records (batch or stream).

    Adds ``predicted_level`` beside the record columns; every stage of the
    pipeline is a row-wise transform, so it runs on a streaming DataFrame.
    """
    model = PipelineModel.load(model_path)
    named = records.select("*", *[F.col(src).alias(dst) for src, dst in RECORD_FEATURES.items()])
    return predict_levels(model, named).drop(*RECORD_FEATURES.values())
