"""Natality jobs: summaries, exploratory statistics, birth-weight and twin
models, batch scoring with the published linear model, experiment targeting,
profile storage and reproducible sampling, all over the ``births`` table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventide.operators import evaluation as V
from eventide.operators import explore as X
from eventide.operators import models as M
from eventide.operators import prep as P
from eventide.operators.bootstrap import replicate_sums
from eventide.operators.scoring import NATALITY_PMML, linear_score, read_pmml, write_pmml
from eventide.session import new_run_folder, use_utc
from eventide.sources import profiles as S9
from eventide.sources.sinks import write_table
from eventide.sources.tables import read_table

MEASURES = ["year", "plurality", "apgar_5min", "mother_age", "father_age", "gestation_weeks",
            "ever_born", "weight_pounds"]
MODEL_INPUTS = ["year", "plurality", "apgar_5min", "mother_age", "father_age", "gestation_weeks",
                "ever_born", "mother_married"]
CORR_COLUMNS = ["weight_pounds", "gestation_weeks", "mother_age", "father_age", "apgar_5min",
                "ever_born", "plurality"]
UNKNOWN_99 = ["father_age", "gestation_weeks", "apgar_5min"]
TWIN_FEATURES = ["weight_pounds", "gestation_weeks", "mother_age", "ever_born"]
FOREST_FEATURES = ["weight_pounds", "gestation_weeks", "mother_age", "ever_born", "apgar_5min"]
LASSO_FEATURES = TWIN_FEATURES + ["apgar_5min", "mother_married"]
LASSO_PATH = [0.05, 0.02, 0.01, 0.005, 0.002, 0.001]
SEED = 42


def births(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "births")


# ---- summaries and exploratory statistics ----

def summarize_births(spark, folder):
    return X.summarize(births(spark, folder), MEASURES)


def weight_by_plurality(spark, folder):
    return X.grouped_summary(births(spark, folder), "plurality", "weight_pounds", mean_digits=1)


def approx_weight_quantiles(spark, folder, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)):
    """Sketch-based quantiles (rank error 1/10000): one pass, bounded memory."""
    q = births(spark, folder).agg(
        F.percentile_approx("weight_pounds", list(probs), 10000).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "value")


def weight_histogram(spark, folder, bins=10):
    return X.histogram(births(spark, folder), "weight_pounds", bins)


def _weight_gestation(spark, folder):
    b = births(spark, folder)
    return b.where(F.col("weight_pounds").isNotNull() & F.col("gestation_weeks").isNotNull()
                   & (F.col("gestation_weeks") != 99))


def weight_box_stats(spark, folder):
    out = X.box_stats(_weight_gestation(spark, folder), "weight_pounds", "gestation_weeks")
    return out.select("gestation_weeks", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


def weight_gestation_grid(spark, folder):
    rows = _weight_gestation(spark, folder)
    out = X.grid_counts(rows, "gestation_weeks", "weight_pounds", F.floor("weight_pounds").cast("bigint"))
    return out.select("gestation_weeks", F.col("y_bin").alias("weight_bin"), "count", "r2")


def _corr_rows(spark, folder):
    b = births(spark, folder)
    cols = [P.null_if_code(c).alias(c) if c in UNKNOWN_99 else F.col(c) for c in CORR_COLUMNS]
    return b.select("birth_id", *cols).dropna(subset=CORR_COLUMNS)


def birth_correlations(spark, folder):
    return X.correlation_matrix(_corr_rows(spark, folder), CORR_COLUMNS)


def birth_rank_correlations(spark, folder):
    return X.rank_correlation_matrix(_corr_rows(spark, folder), CORR_COLUMNS, "birth_id")


IMPORTANCE_FEATURES = ["gestation_weeks", "mother_age", "plurality"]


def _importance_rows(spark, folder):
    b = births(spark, folder)
    return (b.select("birth_id", "weight_pounds", *IMPORTANCE_FEATURES)
            .dropna().where(F.col("gestation_weeks") != 99))


def weight_relative_importance(spark, folder):
    return X.relative_importance(_importance_rows(spark, folder), "weight_pounds", IMPORTANCE_FEATURES)


def bootstrap_importance(spark, folder, replicates=200, seed=SEED):
    """Bootstrap of the importance shares: weighted moments are summed per
    replicate in one pass, and the p x p algebra runs per replicate on the
    driver. Returns, per (method, feature): the share, its 2.5%/97.5%
    interval, its mean rank with interval; and per pair of features the
    interval of their share difference (rows with ``other`` set)."""
    rows = _importance_rows(spark, folder)
    cols = ["weight_pounds"] + IMPORTANCE_FEATURES
    moments = {"n": F.lit(1.0)} | {f"s_{i}": F.col(c) for i, c in enumerate(cols)}
    moments |= {f"p_{i}_{j}": F.col(a).cast("double") * F.col(b) for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i}
    per_rep = replicate_sums(rows.select("birth_id", *[v.alias(n) for n, v in moments.items()]), "birth_id", list(moments),
                             replicates, seed).collect()  # one row per replicate
    full = X.importance_shares(X.correlation_from_moments(rows.agg(*X.moment_sums(cols)).first(), len(cols)))
    samples: dict[str, list[np.ndarray]] = {m: [] for m in full}
    for r in per_rep:
        s = X.importance_shares(X.correlation_from_moments(r, len(cols)))
        for m in s:
            samples[m].append(s[m])
    out = []
    for m, arr in samples.items():
        a = np.array(arr)
        ranks = np.argsort(np.argsort(-a, axis=1), axis=1) + 1
        for i, f in enumerate(IMPORTANCE_FEATURES):
            out.append((m, f, None, float(full[m][i]), float(np.percentile(a[:, i], 2.5)),
                        float(np.percentile(a[:, i], 97.5)), float(ranks[:, i].mean()),
                        float(np.percentile(ranks[:, i], 2.5)), float(np.percentile(ranks[:, i], 97.5))))
            for j, g in enumerate(IMPORTANCE_FEATURES):
                if j > i:
                    d = a[:, i] - a[:, j]
                    out.append((m, f, g, float(full[m][i] - full[m][j]), float(np.percentile(d, 2.5)),
                                float(np.percentile(d, 97.5)), None, None, None))
    schema = ("method string, feature string, other string, share double, lower double, upper double, "
              "mean_rank double, rank_lower double, rank_upper double")
    return spark.createDataFrame(out, schema)


def twin_information_gain(spark, folder):
    b = births(spark, folder).where(F.col("plurality").isNotNull())
    w = b.where(F.col("weight_pounds").isNotNull()).agg(F.min("weight_pounds").alias("lo"),
                                                         F.max("weight_pounds").alias("hi"))
    b = b.crossJoin(F.broadcast(w))  # one-row frame
    width = (F.col("hi") - F.col("lo")) / 10.0
    weight_bin = F.when(F.col("weight_pounds").isNull(), F.lit(None)).when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("weight_pounds") - F.col("lo")) / width) + 1, F.lit(10)))
    features = {"weight_pounds": weight_bin, "gestation_weeks": F.col("gestation_weeks"),
                "mother_age": F.col("mother_age"), "apgar_5min": F.col("apgar_5min"),
                "ever_born": F.col("ever_born")}
    label = (F.col("plurality") == 2).cast("int")
    return X.information_gain(b, label, features)


def gestation_ecdf(spark, folder):
    return X.ecdf(births(spark, folder), "gestation_weeks")


def plurality_frequency(spark, folder):
    return X.frequency_table(births(spark, folder), "plurality")


# ---- the published linear model ----

def complete_records(spark, folder):
    return births(spark, folder).dropna(subset=MODEL_INPUTS + ["weight_pounds"])


SCORED_SCHEMA = T.StructType([T.StructField("birth_id", T.LongType()),
                              T.StructField("actual_weight", T.DoubleType()),
                              T.StructField("predicted_weight", T.DoubleType())])


def scored_records(spark, folder, model_path=NATALITY_PMML):
    spec = read_pmml(model_path)
    return complete_records(spark, folder).select(
        "birth_id", F.col("weight_pounds").alias("actual_weight"), linear_score(spec).alias("predicted_weight"))


def score_births_to_table(spark, folder, model_path=NATALITY_PMML, table_path=None):
    """Score complete records with the exported model and append them to a
    table of declared schema; returns the table as read back."""
    table_path = table_path or os.path.join(new_run_folder(spark, "births-scored"), "predictions")
    write_table(scored_records(spark, folder, model_path), table_path, schema=SCORED_SCHEMA, mode="append")
    return spark.read.schema(SCORED_SCHEMA).parquet(table_path)


def score_births_linear(spark, folder, model_path=NATALITY_PMML):
    spec = read_pmml(model_path)
    return births(spark, folder).select("birth_id", linear_score(spec).alias("prediction"))


def score_model_quality(spark, folder):
    return V.regression_metrics(scored_records(spark, folder), "actual_weight", "predicted_weight")


def assign_experiment_groups(spark, folder, threshold=8.0):
    s = score_births_linear(spark, folder)
    return s.withColumn("Experiment", P.assign_group(F.col("prediction"), threshold))


def _profile_updates(spark, folder):
    g = assign_experiment_groups(spark, folder)
    return g.select(F.concat(F.lit("Record"), F.col("birth_id").cast("string")).alias("key"),
                    "Experiment", "birth_id")


def upsert_profiles(spark, folder, store_root=None):
    """Write stale values for even ids, then upsert every scored birth; each
    step writes a new snapshot of the store. Returns the final snapshot."""
    root = store_root or new_run_folder(spark, "profiles")
    updates = _profile_updates(spark, folder)
    flipped = (updates.where(F.col("birth_id") % 2 == 0)
               .where(F.col("Experiment").isNotNull())
               .select("key", F.when(F.col("Experiment") == "Control", "Treatment")
                       .otherwise("Control").alias("Experiment")))
    first = S9.write_snapshot(S9.upsert(None, flipped, "key"), os.path.join(root, "v1"))
    current = spark.read.parquet(first)
    fresh = updates.where(F.col("Experiment").isNotNull()).select("key", "Experiment")
    second = S9.write_snapshot(S9.upsert(current, fresh, "key"), os.path.join(root, "v2"))
    return spark.read.parquet(second)


def lookup_profiles(spark, folder, store=None):
    store = store if store is not None else upsert_profiles(spark, folder)
    keys = births(spark, folder).select("birth_id", F.concat(F.lit("Record"), F.col("birth_id").cast("string")).alias("key"))
    return S9.lookup(store, keys, "key", "Experiment").select("birth_id", "key", "Experiment")


# ---- fitted models ----

def _model_rows(spark, folder):
    return complete_records(spark, folder).withColumn("mother_married", P.as_flag(F.col("mother_married")))


def fit_weight_linear(spark, folder):
    return M.linear_table(_model_rows(spark, folder), "weight_pounds", MODEL_INPUTS)


def train_publish_weight_model(spark, folder, model_root=None):
    """Fit, save (Spark ML folder plus PMML export), reload in a fresh job
    and score every complete record with the reloaded model."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    root = model_root or new_run_folder(spark, "weight-model")
    rows = _model_rows(spark, folder).select(
        "birth_id", *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS],
        F.col("weight_pounds").alias("label"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features"),
                            LinearRegression(solver="normal", regParam=0.0)])
    model = pipe.fit(rows)
    model.write().overwrite().save(os.path.join(root, "spark-model"))
    write_pmml(spark, M.linear_spec(model.stages[-1], MODEL_INPUTS, target="weight_pounds"),
               os.path.join(root, "model.pmml"), "Linear model of birth weight")
    reloaded = PipelineModel.load(os.path.join(root, "spark-model"))
    return reloaded.transform(rows).select("birth_id", "prediction")


def twin_rows(spark, folder):
    b = births(spark, folder)
    return (b.dropna(subset=["plurality", "weight_pounds", "gestation_weeks", "mother_age", "ever_born"])
            .where(F.col("gestation_weeks") != 99)
            .withColumn("label", (F.col("plurality") == 2).cast("int")))


def twins_logistic(spark, folder):
    return M.logistic_table(twin_rows(spark, folder), "label", TWIN_FEATURES, reg=0.0)


def _lasso_rows(spark, folder):
    return (twin_rows(spark, folder)
            .dropna(subset=["apgar_5min", "mother_married"]).where(F.col("apgar_5min") != 99)
            .withColumn("mother_married", P.as_flag(F.col("mother_married"))))


def _deviance(model, data: DataFrame) -> float:
    p = vector_to_array(F.col("probability"))[1]
    y = F.col("label")
    eps = 1e-15
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    row = model.transform(data).agg(F.sum(-2 * (y * F.log(pc) + (1 - y) * F.log(1 - pc))).alias("d")).first()
    return float(row["d"])


def twins_lasso_path(spark, folder, lambdas=tuple(LASSO_PATH)):
    rows = _lasso_rows(spark, folder).cache()
    data = M.assemble(rows.select("label", *LASSO_FEATURES), LASSO_FEATURES).select(
        F.col("label").cast("double").alias("label"), "features")
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("p")).first()
    n, pbar = stats["n"], stats["p"]
    null_dev = -2 * n * (pbar * np.log(pbar) + (1 - pbar) * np.log(1 - pbar)) if 0 < pbar < 1 else float("nan")

    def fit(lam):
        m = M.fit_logistic(rows, "label", LASSO_FEATURES, reg=lam, l1=1.0, standardize=True)
        return lam, m, 1 - _deviance(m, data) / null_dev

    out = []
    for lam, m, dev in M.sweep(fit, list(lambdas), parallelism=3):
        out.append((lam, "intercept", float(m.intercept), float(dev)))
        out += [(lam, f, float(c), float(dev)) for f, c in zip(LASSO_FEATURES, m.coefficients)]
    rows.unpersist()
    return spark.createDataFrame(out, "lambda double, term string, coefficient double, dev_explained double")


def twins_lambda_cv(spark, folder, lambdas=tuple(LASSO_PATH), folds=10):
    rows = _lasso_rows(spark, folder).withColumn("fold", F.pmod("birth_id", F.lit(folds)))
    data = M.assemble(rows.select("fold", "label", *LASSO_FEATURES), LASSO_FEATURES).select(
        "fold", F.col("label").cast("double").alias("label"), "features").cache()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    from pyspark.ml.classification import LogisticRegression

    def fit(setting):
        lam, k = setting
        est = LogisticRegression(regParam=lam, elasticNetParam=1.0, standardization=True,
                                 maxIter=500, tol=1e-10)
        m = est.fit(data.where(F.col("fold") != k))
        return lam, k, evaluator.evaluate(m.transform(data.where(F.col("fold") == k)))

    results = M.sweep(fit, [(lam, k) for lam in lambdas for k in range(folds)], parallelism=8)
    data.unpersist()
    by_lam = {}
    for lam, _, auc in results:
        by_lam.setdefault(lam, []).append(auc)
    stats = [(lam, float(np.mean(v)), float(np.std(v, ddof=1))) for lam, v in by_lam.items()]
    best = max(stats, key=lambda t: (t[1], t[0]))[0]
    return spark.createDataFrame([(lam, m, s, lam == best) for lam, m, s in stats],
                                 "lambda double, mean_auc double, sd_auc double, chosen boolean")


def _forest_rows(spark, folder):
    rows = twin_rows(spark, folder)
    return rows.select("birth_id", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                               for c in FOREST_FEATURES])


def _train_test(rows, key="birth_id", modulus=10):
    return rows.where(F.pmod(key, F.lit(modulus)) != 0), rows.where(F.pmod(key, F.lit(modulus)) == 0)


def twins_forest(spark, folder, trees=200):
    """Forest of unpruned-depth trees (MLlib's maximum depth); leaves keep at
    least 20 rows so the rare positive class gets graded probabilities."""
    train, test = _train_test(_forest_rows(spark, folder))
    model = M.forest_pipeline(FOREST_FEATURES, "label", "classifier", trees=trees, depth=30,
                              minInstancesPerNode=20, featureSubsetStrategy="sqrt").fit(train)
    return M.probability_of_one(model.transform(test)).select("birth_id", "probability")


def twins_boosted(spark, folder, iters=60):
    """Boosted shallow trees; their depth was chosen on folds of the training rows."""
    train, test = _train_test(_forest_rows(spark, folder))
    model = M.boosted_pipeline(FOREST_FEATURES, "label", iters=iters, depth=2).fit(train)
    return M.probability_of_one(model.transform(test)).select("birth_id", "probability")


# ---- evaluation of the fixed twin score ----

def twins_fixed_score(spark, folder):
    b = births(spark, folder)
    rows = (b.dropna(subset=["plurality", "weight_pounds", "gestation_weeks"])
            .where(F.col("gestation_weeks") != 99))
    z = 8 - 0.9 * F.col("weight_pounds") - 0.1 * F.col("gestation_weeks")
    return rows.select("birth_id", (F.col("plurality") == 2).cast("int").alias("label"),
                       F.round(1 / (1 + F.exp(-z)), 6).alias("score"))


def twins_roc_curve(spark, folder):
    return V.roc_curve(twins_fixed_score(spark, folder), "label", "score")


def twins_roc_auc(spark, folder):
    return V.roc_auc(twins_fixed_score(spark, folder), "label", "score")


def twins_classification_metrics(spark, folder):
    return V.classification_metrics(twins_fixed_score(spark, folder), "label", "score", 0.5)


def twins_lift_table(spark, folder):
    return V.lift_table(twins_fixed_score(spark, folder), "label", "score", "birth_id", bins=10)


# ---- sampling and preparation ----

def sample_births(spark, folder, n=10000, seed=SEED):
    rows = complete_records(spark, folder).select("birth_id", "weight_pounds", "gestation_weeks")
    return P.sample_n(rows, n, "birth_id", seed)


def assign_birth_ids(spark, folder, seed=SEED):
    return P.assign_ids(births(spark, folder).select("birth_id"), "birth_id", 10, seed).select(
        "birth_id", "id", "partition_id")


def births_fill_missing(spark, folder):
    b = births(spark, folder).where(F.col("weight_pounds").isNotNull())
    nums = ["year", "plurality", "apgar_5min", "mother_age", "father_age", "gestation_weeks", "ever_born"]
    filled = P.fill_missing(b.select("birth_id", *nums, "mother_married", "weight_pounds"), nums, 0,
                            codes={c: 99 for c in UNKNOWN_99})
    return filled.select("birth_id", *nums, P.as_flag(F.col("mother_married")).alias("married"), "weight_pounds")
