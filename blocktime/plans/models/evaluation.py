"""Model evaluation on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.operators.prefix_sums import with_running_total

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for held-out rows and their evaluation metrics. Undefined metrics are `None`."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the metrics and return the predictions."""
        log.info(
            "%s: %s",
            model_name,
            ", ".join(f"{name} = {value}" for name, value in self.metrics.items()),
        )
        return self.predictions


def area_under_roc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute ROC AUC, counting ties as half. Return `None` unless both classes are present.

    Rows are counted per distinct probability, then accumulated with a range-partitioned running total.
    """
    counts = predictions.groupBy(probability_col).agg(
        F.expr(f"CAST(count_if({label_col}) AS DOUBLE) AS hits"),
        F.expr(f"CAST(count_if(NOT {label_col}) AS DOUBLE) AS misses"),
    )
    cumulative_counts = with_running_total(
        counts, [probability_col], F.col("misses"), "misses_so_far"
    )
    auc_expr = (
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses))"
    )
    return cumulative_counts.selectExpr(auc_expr).first()[0]
