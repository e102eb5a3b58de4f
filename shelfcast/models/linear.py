"""A global ridge regression model of demand, fitted across all series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))


def fit_ridge(
    df: DataFrame, features: Sequence[str], penalty: float
) -> LinearModel | None:
    """Minimise the mean squared error plus `penalty` times the sum of squared coefficients.

    Features are not standardized and the intercept is not penalized. Returns None for empty input.
    """
    label_stddev = df.agg(F.stddev_pop("demand")).first()[0]
    if label_stddev is None:
        return None
    # MLlib divides the penalty by the label's standard deviation, so multiply to compensate.
    regression = LinearRegression(
        labelCol="demand",
        regParam=penalty * label_stddev,
        standardization=False,
        solver="normal",
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = regression.fit(assembler.transform(df).select("demand", "features"))
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
