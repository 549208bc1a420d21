"""Logistic regression with named features, scored as a native column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count_if, expr, inline, lit

from payweave.functions.measures import row_count
from payweave.storage.scratch import materialize_observed
from payweave.storage.tables import VersionedTable, cutoff_path

INTERCEPT = "intercept"

_SCHEMA = "term string, expression string, weight double, row_count bigint, fraud_count bigint"

# Maps feature names to SQL expressions. Booleans are cast to 1 or 0, and nulls are filled with 0.
Features = Mapping[str, str]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: each term's SQL expression and weight, plus training row and fraud counts.

    The model stores its own expressions, so later changes to feature definitions do not affect it.
    """

    terms: Features
    weights: Mapping[str, float]
    row_count: int
    fraud_count: int

    @property
    def saw_both_labels(self) -> bool:
        return 0 < self.fraud_count < self.row_count

    def probability(self) -> Column:
        """Return a column expression for the predicted fraud probability."""
        weighted_terms = [
            f"{self.weights[name]!r}D * {_as_double_sql(sql)}"
            for name, sql in self.terms.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(weighted_terms)})))")

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``, with its ``expression``, ``weight`` and training counts."""
        terms = arrays_zip(
            lit(list(self.terms)).alias("term"),
            lit(list(self.terms.values())).alias("expression"),
            lit([self.weights[name] for name in self.terms]).alias("weight"),
        )
        return spark.range(1, numPartitions=1).select(
            inline(terms),
            lit(self.row_count).cast("bigint").alias("row_count"),
            lit(self.fraud_count).cast("bigint").alias("fraud_count"),
        )


def fit_logistic(training_data: DataFrame, features: Features) -> LogisticModel:
    """Fit ``fraud_flag`` by Newton's method, with a roughly standard normal prior on each weight.

    Features are not scaled. Unless both classes are present, the model is a smoothed base rate.
    """
    aggregated, baseline_model = _aggregate_training_data(training_data, features)
    if not baseline_model.saw_both_labels:
        return baseline_model
    # The solver scales its penalty by the total variance of the labels.
    variance = baseline_model.fraud_count * (
        1 - baseline_model.fraud_count / baseline_model.row_count
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="rows", regParam=1 / variance
    )
    fitted_model = estimator.fit(
        aggregated.withColumn("label", col("frauds") / col("rows"))
    )
    return replace(baseline_model, weights=_extract_weights(fitted_model, features))


def fit_with_penalty(
    training_data: DataFrame, features: Features, l2_penalty: float
) -> LogisticModel:
    """Fit a model like ``fit_logistic``, but with an explicit L2-regularised objective.

    Minimises mean log loss plus ``l2_penalty`` times the sum of squared non-intercept weights.
    """
    aggregated, baseline_model = _aggregate_training_data(training_data, features)
    if not baseline_model.saw_both_labels:
        return baseline_model
    estimator = LogisticRegression(
        weightCol="copies",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=500,
        tol=1e-8,
    )
    weighted_rows = aggregated.selectExpr(
        "features", "stack(2, 1, frauds, 0, rows - frauds) (label, copies)"
    )
    return replace(
        baseline_model,
        weights=_extract_weights(
            estimator.fit(weighted_rows.filter("copies > 0")), features
        ),
    )


class ModelStore:
    """Stores fitted models as small Parquet tables, keyed by training cutoff."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, cutoff: datetime, model: LogisticModel) -> None:
        """Save a model as the latest version for its cutoff."""
        self._table(cutoff).publish(model.to_rows(self.spark))

    def load(self, cutoff: datetime) -> LogisticModel | None:
        """Load the latest model for a cutoff, or return ``None`` if there is none."""
        rows = self._table(cutoff).read().collect()
        if not rows:
            return None
        terms = {row.term: row.expression for row in rows}
        weights = {row.term: row.weight for row in rows}
        return LogisticModel(terms, weights, rows[0].row_count, rows[0].fraud_count)

    def _table(self, cutoff: datetime) -> VersionedTable:
        return VersionedTable(self.spark, cutoff_path(self.path, cutoff), _SCHEMA)


def _aggregate_training_data(
    training_data: DataFrame, features: Features
) -> tuple[DataFrame, LogisticModel]:
    """Return ``rows`` and ``frauds`` counts per distinct feature vector, and a base-rate model.

    The input is scanned only once; the solver iterates over the much smaller aggregate.
    """
    feature_columns = [
        expr(_as_double_sql(sql)).alias(name) for name, sql in features.items()
    ]
    aggregated, counts = materialize_observed(
        training_data.groupBy(feature_columns).agg(
            row_count().alias("rows"), count_if("fraud_flag").alias("frauds")
        ),
        expr("coalesce(sum(rows), 0) AS row_count"),
        expr("coalesce(sum(frauds), 0) AS fraud_count"),
    )
    fraud_count = counts["fraud_count"]
    non_fraud_count = counts["row_count"] - counts["fraud_count"]
    weights = {
        INTERCEPT: math.log((fraud_count + 1) / (non_fraud_count + 1)),
        **dict.fromkeys(features, 0.0),
    }
    baseline_model = LogisticModel({INTERCEPT: "1", **features}, weights, **counts)
    return (
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            aggregated
        ),
        baseline_model,
    )


def _extract_weights(fitted_model: Model, features: Features) -> dict[str, float]:
    return {
        INTERCEPT: fitted_model.intercept,
        **dict(zip(features, map(float, fitted_model.coefficients))),
    }


def _as_double_sql(sql: str) -> str:
    return f"coalesce(DOUBLE({sql}), 0)"
