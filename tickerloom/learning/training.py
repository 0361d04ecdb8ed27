"""Shared training utilities for the supervised models."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

# Start of the holdout period (inclusive). Models are trained only on data known before this date.
HOLD_OUT_FROM = date(2021, 1, 1)


def make_sql_stage(*expressions: str) -> SQLTransformer:
    """Create a pipeline stage that adds columns, so that their SQL expressions are saved with the model."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def make_fallback_model(prediction_expr: str) -> PipelineModel:
    """Create a fallback for when there is no training data. It can be saved, loaded and applied like any other model."""
    return PipelineModel([make_sql_stage(prediction_expr)])
