"""Train a correction to a simple baseline and evaluate it on a holdout set.

The correction is a ridge regression on the baseline's residuals. With little training data it
shrinks toward zero, so predictions fall back to the baseline instead of fitting noise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.sources.scratch import materialize_with, write_and_read
from tossup.sources.versions import new_version


def is_held_out_contest() -> Column:
    """Flag about 25% of contests as held out, hashing the name for a deterministic split."""
    return F.expr("left(md5(contest), 1) IN ('0', '1', '2', '3')")


@dataclass(frozen=True)
class CorrectionTask:
    """Column names and settings for a baseline correction model. Missing features default to 0.

    The model corrects ``baseline`` and is benchmarked against ``yardstick``.
    With ``prior_contests`` training contests, regularization shrinks the correction by about half.
    If ``is_probability`` is set, predictions are clipped to [0, 1] and no intercept is fitted.
    """

    target: str
    baseline: str
    yardstick: str
    prediction: str
    features: Sequence[str]
    prior_contests: float
    is_probability: bool

    def fit_and_score(self, cases: DataFrame, output_dir: str) -> DataFrame:
        """Train on cases that are not ``held_out`` and return the holdout set with predictions.

        Writes ``model``, ``predictions`` (from the saved model) and ``scores`` to a new version
        under ``output_dir``.
        """
        residual = f"(double({self.target}) - {self.baseline})"
        label = F.expr(
            f"if(NOT held_out AND abs({residual}) < double('Infinity'), {residual}, NULL)"
        )
        cases, train_metrics = materialize_with(
            cases.fillna(0.0, subset=list(self.features)).withColumn("label", label),
            F.expr(
                "approx_count_distinct(if(label IS NULL, NULL, contest)) AS contests"
            ),
            F.expr("stddev_pop(label) AS spread"),
        )
        holdout_cases = cases.filter("held_out").drop("label")
        with new_version(cases.sparkSession, output_dir) as path:
            if train_metrics["spread"]:
                train_cases = cases.filter("label IS NOT NULL")
                self._pipeline(**train_metrics).fit(train_cases).save(f"{path}/model")
                predictions = self.predict(holdout_cases, f"{path}/model")
            else:
                predictions = holdout_cases.withColumn(
                    self.prediction, F.col(self.baseline)
                )
            predictions = write_and_read(predictions, f"{path}/predictions")
            self._scores(predictions).write.parquet(f"{path}/scores")
        return predictions

    def predict(self, cases: DataFrame, model_path: str) -> DataFrame:
        """Add the prediction column using the model saved at ``model_path``."""
        imputed = cases.fillna(0.0, subset=list(self.features))
        prediction_expr = f"{self.baseline} + correction"
        if self.is_probability:
            prediction_expr = f"greatest(least({prediction_expr}, 1), 0)"
        transformed = PipelineModel.load(model_path).transform(imputed)
        return transformed.selectExpr(
            *cases.columns, f"{prediction_expr} AS {self.prediction}"
        )

    def _pipeline(self, contests: int, spread: float) -> Pipeline:
        # Spark divides the penalty by the label's standard deviation, so multiply to compensate.
        regression = LinearRegression(
            predictionCol="correction",
            regParam=spread * self.prior_contests / contests,
            fitIntercept=not self.is_probability,
            solver="normal",
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        return Pipeline(stages=[assembler, regression])

    def _scores(self, predictions: DataFrame) -> DataFrame:
        stack_expr = (
            f"stack(2, 'model', {self.prediction}, 'baseline', {self.yardstick})"
        )
        actual_expr = f"double({self.target}) AS actual"
        return (
            predictions.selectExpr(f"{stack_expr} AS (predictor, value)", actual_expr)
            .groupBy("predictor")
            .agg(
                F.expr("count(*) AS cases"),
                F.expr("avg(pow(value - actual, 2)) AS mse"),
            )
            .selectExpr("*", "sqrt(mse) AS rmse")
        )
