"""Publish model predictions and holdout error metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from draftlens.plans.forecasts import evaluate_predictions
from draftlens.sources.results import replace_table

logger = logging.getLogger(__name__)


def publish_forecast(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    output: str,
    held_out: str = "true",
) -> DataFrame:
    """Write ``<output>/predictions`` and ``<output>/errors``, log metrics and return predictions.

    ``held_out`` is a SQL predicate selecting the rows excluded from their model's training set.
    """
    predictions = replace_table(scored, f"{output}/predictions")
    evaluation = evaluate_predictions(
        predictions.filter(held_out), label_col, prediction_col
    )
    metrics = replace_table(evaluation, f"{output}/errors").first()
    logger.info(
        "%s: %d held-out rows, mean squared error %s, baseline %s",
        prediction_col,
        *metrics,
    )
    return predictions.drop("baseline")
