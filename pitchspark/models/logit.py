"""A two-class logistic model that is fitted once, saved with its scaling, and scored anywhere.

The stored model is one row of numbers. Scoring is a column expression made from
it, so a row gets the same probability alone, in a batch or in a stream.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.models.trees import assemble
from pitchspark.operators import features as ft


@dataclass(frozen=True)
class Logit:
    """Log-odds = intercept + weights times (feature - mean) / deviation.

    ``constant`` is set instead where the training rows had one class alone, and
    is null if there were none.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float
    fitted: bool
    constant: float | None

    SCHEMA = ("features array<string>, means array<double>, deviations array<double>, weights array<double>, "
              "intercept double, fitted boolean, constant double")

    @classmethod
    def fit(cls, train: DataFrame, features: list[str], label: str, c: float = 1.0, weight: str | None = None) -> Logit:
        """Minimise the summed log loss plus half the sum of squared weights over ``c``; the intercept is free.

        ``weight`` names a column by which each row's loss counts.
        """
        share = F.lit(1.0) if weight is None else F.col(weight)
        total, positive = train.agg(F.sum(share), F.sum(F.when(F.col(label) == 1, share).otherwise(0.0))).first()
        if not total or positive in (0.0, total):
            return cls(features, [], [], [], 0.0, False, positive / total if total else None)
        scaling = ft.fit_standardizer(train, features)
        columns = ft.apply_standardizer(train, scaling)
        rows = assemble(train.select(F.col(label).cast("double").alias("label"), share.alias("weight"), *columns), [f"{name}_z" for name in features])
        # MLlib divides the loss by the rows' total weight.
        model = LogisticRegression(regParam=1.0 / (c * total), weightCol="weight", standardization=False, maxIter=500, tol=1e-12).fit(rows)
        means, deviations = zip(*scaling.values())
        return cls(features, list(means), list(deviations), model.coefficients.toArray().tolist(), float(model.intercept), True, None)

    def probability(self) -> Column:
        if not self.fitted:
            return F.lit(self.constant).cast("double")
        odds = F.lit(self.intercept)
        for name, mean, deviation, weight in zip(self.features, self.means, self.deviations, self.weights):
            odds = odds + weight * (F.col(name).cast("double") - mean) / deviation
        return 1 / (1 + F.exp(-odds))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([astuple(self)], self.SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Logit:
        return cls(**spark.read.parquet(path).first().asDict())
