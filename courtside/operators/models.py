"""Least-squares projection models fitted with Spark MLlib.

The fit is a distributed aggregation (MLlib's normal-equation solver sums the
Gram matrix on the executors); only the coefficients return to the driver.
Scoring uses a plain column expression built from those coefficients, so a
row with a null input keeps its row and gets a null prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEAM_FEATURES = ("opp_fp_allowance", "team_total")
PLAYER_FEATURES = ("mp", "usg", "fppm", "team_total", "opp_fp_allowance")


@dataclass
class FittedModel:
    features: tuple
    intercept: float | None
    coefficients: tuple
    n_rows: int
    pipeline: PipelineModel | None = None

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        return df.withColumn(out, self.expression())

    def expression(self) -> Column:
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(self.intercept)
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(name).cast("double")
        return expr

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept, self.n_rows)]
        rows += [(f, b, self.n_rows) for f, b in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double, n_rows long")

    def save(self, path: str) -> None:
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(path)


def from_coefficients(table: DataFrame, features) -> FittedModel:
    """The model whose coefficient_table was stored: one row per feature and the intercept."""
    terms = {r["term"]: r for r in table.collect()}
    start = terms["intercept"]
    return FittedModel(tuple(features), start["coefficient"], tuple(terms[f]["coefficient"] for f in features), start["n_rows"])


def fit_ols(train: DataFrame, features, label: str = "fp") -> FittedModel:
    """Ordinary least squares with intercept of label on features, over the
    rows where label and every feature are present. Without such rows, as on a
    season's first night, coefficients and predictions are null."""
    features = tuple(features)
    cols = [label, *features]
    rows = train.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    if rows.isEmpty():
        return FittedModel(features, None, (None,) * len(features), 0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="__features")
    lr = LinearRegression(
        featuresCol="__features", labelCol=label, fitIntercept=True, regParam=0.0,
        elasticNetParam=0.0, solver="auto", standardization=False,
    )
    model = Pipeline(stages=[assembler, lr]).fit(rows)
    lr_model = model.stages[-1]
    n = lr_model.summary.numInstances
    return FittedModel(features, float(lr_model.intercept), tuple(float(x) for x in lr_model.coefficients), int(n), model)


def product_sums(columns) -> dict[str, Column]:
    """The sums of products of all pairs of columns and of a constant 1, by the name of the pair: what least
    squares needs of any number of rows. Sums of parts add up to those of the whole."""
    value = {"one": F.lit(1.0), **{c: F.col(c).cast("double") for c in columns}}
    return {f"{a}*{b}": F.sum(value[a] * value[b]) for a, b in combinations_with_replacement(value, 2)}


def with_shared_column(sums: DataFrame, columns, shared: str, by: str) -> DataFrame:
    """Product sums per ``by`` from those of groups whose rows all have the same value in the column ``shared``,
    which joins the columns: its products are that value times the group's sums."""
    own, x = ["one", *columns], F.col(shared)
    total = {f"{a}*{b}": F.sum(F.col(f"`{a}*{b}`")) for a, b in combinations_with_replacement(own, 2)}
    total |= {f"{c}*{shared}": F.sum(x * F.col(f"`one*{c}`")) for c in own}
    total[f"{shared}*{shared}"] = F.sum(x * x * F.col("`one*one`"))
    return sums.groupBy(by).agg(*[c.alias(name) for name, c in total.items()])


# Below these shares of rounding noise a column counts as constant, or as a combination of others.
CONSTANT, COMBINED = 1e-12, 1e-9


def _least_squares(sums: np.ndarray) -> list[float | None]:
    """Intercept and slopes from the product sums of 1, the features and the label, in this order."""
    k, mean = len(sums) - 2, sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    var = np.diag(spread)[:k]
    if (var > CONSTANT * (mean[:k] ** 2 + 1e-6)).all():
        scale = np.sqrt(var)
        alike = spread[:k, :k] / np.outer(scale, scale)
        if np.linalg.eigvalsh(alike)[0] > COMBINED:
            slope = np.linalg.solve(alike, spread[:k, k] / scale) / scale
            return [float(mean[k] - slope @ mean[:k]), *map(float, slope)]
    return [None] * (k + 1)


def solve_by(sums: DataFrame, by: str, features, label: str) -> DataFrame:
    """The least-squares model of each row of product sums: its intercept and the coefficient of each feature, all
    null when the solution isn't unique. There is a row per date at most, so the sums are solved in Python."""
    names, models = ("one", *features, label), []
    for row in sums.collect():
        value = row.asDict()
        products = np.array([[value.get(f"{a}*{b}", value.get(f"{b}*{a}")) for b in names] for a in names], float)
        models.append((value[by], *_least_squares(products), int(products[0, 0])))
    terms = ", ".join(f"{c} double" for c in ("intercept", *features))
    return sums.sparkSession.createDataFrame(models, f"{by} {dict(sums.dtypes)[by]}, {terms}, n_rows long")


def predict_by(df: DataFrame, models: DataFrame, by: str, features, out: str) -> DataFrame:
    """Add the prediction of the row's own model. models has one row per value of ``by``, at most one per date."""
    terms = models.select(F.col(by).alias("__by"), *[F.col(c).alias(f"__m_{c}") for c in ("intercept", *features)])
    j = df.join(F.broadcast(terms), df[by] == terms["__by"], "left")
    value = F.col("__m_intercept")
    for c in features:
        value = value + F.col(f"__m_{c}") * F.col(c).cast("double")
    return j.withColumn(out, value).drop("__by", *[f"__m_{c}" for c in ("intercept", *features)])
