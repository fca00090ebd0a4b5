"""An MLlib evaluator for WMAPE, compatible with ``CrossValidator`` and ``TrainValidationSplit``."""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.amounts import to_units, wmape


class WmapeEvaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Computes WMAPE after rounding predictions to order quantities: non-negative whole units."""

    def __init__(
        self, label_column: str = "label", prediction_column: str = "prediction"
    ) -> None:
        super().__init__()
        self.set(self.labelCol, label_column)
        self.set(self.predictionCol, prediction_column)

    def isLargerBetter(self) -> bool:
        """Return False, since a lower WMAPE is better."""
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        score = wmape(col(self.getLabelCol()), to_units(col(self.getPredictionCol())))
        return dataset.agg(score).first()[0]
