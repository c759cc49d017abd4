"""Prediction request jobs over ``score_requests``: HTTP-style requests
scored from a JSON body or query string, and natality messages scored as a
stream from their attribute maps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.operators.scoring import NATALITY_PMML, read_pmml, request_features, score_requests
from eventide.session import new_run_folder, use_utc
from eventide.sources.tables import read_table, stream_path
from eventide.streaming import ingest as I
from eventide.streaming import scoring as SS

ALIASES = {"married": "mother_married"}


def score_http_requests(spark, folder, model_path=NATALITY_PMML):
    use_utc(spark)
    spec = read_pmml(model_path)
    req = read_table(spark, folder, "score_requests").where(
        (F.col("channel") == "http") & (F.col("model") == "natality"))
    feats = request_features(F.col("body"), F.col("query_string"), None, spec.inputs, ALIASES)
    return score_requests(req, spec, feats, binary={"mother_married"}).select("request_id", "prediction", "success")


def score_request_stream(spark, folder, model_path=NATALITY_PMML):
    """Stream the request table, score natality messages and publish one
    message per request; rerunning with the same checkpoint adds nothing."""
    use_utc(spark)
    spec = read_pmml(model_path)
    root = new_run_folder(spark, "request-stream")
    src = SS.read_requests(spark, stream_path(folder, "score_requests"), "*").where(
        (F.col("channel") == "stream") & (F.col("model") == "natality") & F.col("attributes").isNotNull())
    out = SS.score_attribute_messages(src, spec, ALIASES)
    path = I.run_to_files(out, os.path.join(root, "predictions"), os.path.join(root, "_checkpoint"))
    return spark.read.parquet(path).select("request_id", "payload", "prediction")
