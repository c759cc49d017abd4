"""Model training on MLlib.

Fits run as distributed MLlib jobs over all rows; only coefficients, trees
and summary numbers reach the driver. Results come back as small tables
(one row per term) or as scored DataFrames.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.scoring import LinearSpec


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Numeric columns to one vector column."""
    cast = df.select(*[F.col(c) for c in df.columns if c not in features],
                     *[F.col(c).cast("double").alias(c) for c in features])
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(cast)


def coefficient_table(spark: SparkSession, features: list[str], intercept: float, coefs,
                      extra: dict[str, float] | None = None) -> DataFrame:
    extra = extra or {}
    cols = ["term string", "coefficient double"] + [f"{k} double" for k in extra]
    rows = [("intercept", float(intercept), *extra.values())]
    rows += [(f, float(c), *extra.values()) for f, c in zip(features, coefs)]
    return spark.createDataFrame(rows, ", ".join(cols))


def fit_linear(df: DataFrame, label: str, features: list[str], reg: float = 0.0,
               l1: float = 0.0, max_iter: int = 100, solver: str = "auto"):
    """Least squares with intercept, or elastic net when ``reg`` > 0.
    Returns the fitted MLlib model."""
    data = assemble(df.select(label, *features), features).select(
        F.col(label).cast("double").alias("label"), "features")
    est = LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=l1, maxIter=max_iter, tol=1e-10,
                           solver=("normal" if reg == 0 and solver == "auto" else solver),
                           standardization=True)
    return est.fit(data)


def linear_table(df: DataFrame, label: str, features: list[str], **kw) -> DataFrame:
    """(term, coefficient, rmse, r2) of a linear fit."""
    model = fit_linear(df, label, features, **kw)
    s = model.summary
    return coefficient_table(df.sparkSession, features, model.intercept, model.coefficients,
                             {"rmse": s.rootMeanSquaredError, "r2": s.r2})


def linear_spec(model, features: list[str], target: str | None = None) -> LinearSpec:
    return LinearSpec(intercept=float(model.intercept),
                      numeric={f: float(c) for f, c in zip(features, model.coefficients)},
                      target=target)


def fit_logistic(df: DataFrame, label: str, features: list[str], reg: float = 0.0,
                 l1: float = 0.0, standardize: bool = False, max_iter: int = 500, tol: float = 1e-10):
    """Binary logistic regression; ``reg``/``l1`` give ridge, lasso or
    elastic-net penalties on MLlib's mean-loss scale."""
    data = assemble(df.select(label, *features), features).select(
        F.col(label).cast("double").alias("label"), "features")
    est = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                             elasticNetParam=l1, standardization=standardize, maxIter=max_iter,
                             tol=tol, family="binomial")
    return est.fit(data)


def logistic_table(df: DataFrame, label: str, features: list[str], **kw) -> DataFrame:
    model = fit_logistic(df, label, features, **kw)
    return coefficient_table(df.sparkSession, features, model.intercept, model.coefficients)


def logistic_spec(model, features: list[str]) -> LinearSpec:
    return LinearSpec(intercept=float(model.intercept),
                      numeric={f: float(c) for f, c in zip(features, model.coefficients)}, link="logit")


def probability_of_one(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn(col, vector_to_array(F.col(col))[1])


def forest_pipeline(features: list[str], label: str, kind: str = "classifier", trees: int = 50,
                    depth: int = 30, seed: int = 42, **kw) -> Pipeline:
    """Assembler + random forest. ``depth`` 30 is MLlib's maximum."""
    va = VectorAssembler(inputCols=features, outputCol="features")
    if kind == "classifier":
        est = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                                     maxDepth=depth, seed=seed, **kw)
    else:
        est = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                    maxDepth=depth, seed=seed, **kw)
    return Pipeline(stages=[va, est])


def boosted_pipeline(features: list[str], label: str, iters: int = 50, depth: int = 4,
                     seed: int = 42) -> Pipeline:
    """Assembler + gradient-boosted trees with logistic loss."""
    va = VectorAssembler(inputCols=features, outputCol="features")
    est = GBTClassifier(featuresCol="features", labelCol=label, maxIter=iters, maxDepth=depth,
                        lossType="logistic", seed=seed, stepSize=0.1)
    return Pipeline(stages=[va, est])


def sweep(fit_one, settings: list, parallelism: int = 5) -> list:
    """Run independent fits concurrently as separate Spark jobs; the
    scheduler interleaves their tasks on the shared executors."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(settings)))) as pool:
        return list(pool.map(fit_one, settings))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
