"""Classify card lines as flight or rail by merchant, routing and amount.

Provides a cross-check on the activity that untyped card lines inherit. The model is naive Bayes
over hashed features: it trains in one pass, and its size doesn't depend on the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD
from tripledger.functions.coding import FLIGHT, FLIGHT_TYPE, RAIL, RAIL_TYPE
from tripledger.functions.text import pieces
from tripledger.sources.tables import typed_lines

_HASH_BUCKETS = 1 << 15

# Bucket amounts on a log scale, in steps of roughly 25%.
_PRICE_BAND = "floor(4 * ln(1 + abs(net)))"


def _with_features(lines: DataFrame) -> DataFrame:
    fields = ("line_id", "line_type", "posting_date", "supplier", "routing", "net")
    tokens_sql = f"""array_compact(concat(
        array(concat('merchant:', supplier),
              concat('trade:', substring_index(supplier, ' ', -1)),
              concat('price:', {_PRICE_BAND}),
              concat('price by stops:', {_PRICE_BAND}, ':', array_size(stops))),
        transform(array_distinct(coalesce(stops, array())), stop -> concat('stop:', stop))))"""
    activity_sql = f"""CASE line_type WHEN '{FLIGHT_TYPE}' THEN {FLIGHT}L
                                  WHEN '{RAIL_TYPE}' THEN {RAIL}L END"""
    return (
        typed_lines({CARD: lines}, *fields)
        .withColumn("stops", pieces(F.upper("routing"), "/"))
        .selectExpr(*fields, f"{activity_sql} AS actual", f"{tokens_sql} AS clues")
    )


def _fit(training: DataFrame) -> PipelineModel:
    # One empty example per class smooths the priors and ensures the model sees both classes.
    pseudo_examples = training.sparkSession.range(2).selectExpr(
        "CAST(array() AS array<string>) AS clues", "double(id) AS label"
    )
    labelled = training.selectExpr("clues", f"double(actual = {FLIGHT}) AS label")
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.1)]).fit(
        labelled.unionByName(pseudo_examples)
    )


def classify_activities(
    lines: DataFrame, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on tickets, save the model, and classify holdout tickets and untyped lines.

    Tickets posted on or after ``holdout_start`` are excluded from training. If the training set
    is empty, no model is saved and the predictions are null.
    """
    examples = _with_features(lines)
    is_holdout = f"(posting_date >= DATE'{holdout_start}') IS TRUE"
    training = examples.filter(f"actual IS NOT NULL AND NOT {is_holdout}")
    lines_to_score = examples.filter(
        f"line_type IS NULL OR actual IS NOT NULL AND {is_holdout}"
    )
    if training.isEmpty():
        scored = lines_to_score.selectExpr("*", "double(NULL) AS p_flight")
    else:
        model = _fit(training)
        model.save(model_path)
        scored = model.transform(lines_to_score).withColumn(
            "p_flight", vector_to_array("probability")[1]
        )
    return scored.selectExpr(
        "line_id",
        "IF(line_type IS NULL, 'untyped', 'test') AS role",
        "actual",
        f"CASE p_flight >= 0.5 WHEN true THEN {FLIGHT}L WHEN false THEN {RAIL}L END AS predicted",
        "p_flight",
    )
