"""Shared model utilities: results and reports, concurrent fitting, and out-of-fold scoring."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources.scratch import materialize
from forgepulse.sources.tables import Table

log = logging.getLogger(__name__)

FOLDS = 3

# A fit converges when no coefficient changes by more than this, typically in about a dozen iterations.
# A fit that has not converged after 100 has perfectly separable labels and will never converge.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ModelResult:
    """A model's output `rows` and a small evaluation `report`."""

    rows: DataFrame
    report: DataFrame

    def publish_report(self, location: str) -> DataFrame:
        """Write the report to the table at `location`, log it, and return the output rows."""
        table = Table(self.report.sparkSession, location, self.report.schema)
        table.replace(self.report)
        if log.isEnabledFor(logging.INFO):
            log.info("Model report at %s: %s", location, table.read().collect())
        return self.rows


def fit_concurrently(spark: SparkSession, fit: Callable, params: Iterable) -> list:
    """Call `fit` concurrently for each of `params`, so that their many small Spark jobs overlap."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), param)
            for param in params
        ]
        return [future.result() for future in futures]


def cross_fit(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> ModelResult:
    """Compute an out-of-fold logistic regression `score` for each `actor`.

    `examples` has a boolean `label_col`, numeric `feature_cols`, and a `draw` hash that assigns the
    fold. If the training folds contain only one class, no model is fitted and the score is 0.5.
    The report contains the area under the ROC curve and the maximum iteration count across folds.
    """
    vector = F.array(
        *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in feature_cols]
    )
    fold = F.pmod("draw", F.lit(FOLDS)).alias("fold")
    examples = materialize(
        examples.select("actor", label_col, fold, vector.alias("x")), "examples"
    )
    fold_labels = examples.select("fold", label_col).distinct().collect()
    examples = examples.withColumns(
        {"features": array_to_vector("x"), "label": F.col(label_col).cast("double")}
    )

    def score_fold(test_fold: int) -> tuple[DataFrame, int]:
        test_df = examples.filter(F.col("fold") == test_fold)
        score = F.lit(0.5)
        iterations = 0
        if len({row[label_col] for row in fold_labels if row.fold != test_fold}) == 2:
            # Iteratively reweighted least squares needs far fewer data passes than gradient descent.
            estimator = GeneralizedLinearRegression(
                family="binomial",
                regParam=0.001,
                tol=TOLERANCE,
                maxIter=_MAX_ITERATIONS,
            )
            model = estimator.fit(examples.filter(F.col("fold") != test_fold))
            test_df = model.transform(test_df)
            score = F.col("prediction")
            if (iterations := model.summary.numIterations) >= _MAX_ITERATIONS:
                log.warning(
                    "The fit for fold %d of %s does not converge", test_fold, label_col
                )
        return test_df.select("actor", label_col, score.alias("score")), iterations

    fold_scores, iterations = zip(
        *fit_concurrently(examples.sparkSession, score_fold, range(FOLDS))
    )
    scores = materialize(reduce(DataFrame.union, fold_scores), "scores")

    auc = None
    if len({row[label_col] for row in fold_labels}) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(
            scores.withColumn("label", F.col(label_col).cast("double"))
        )
    report = scores.agg(
        F.count("*").alias("actors"),
        F.count_if(label_col).alias(label_col),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.lit(max(iterations)).alias("iterations"),
    )
    return ModelResult(scores, report)
