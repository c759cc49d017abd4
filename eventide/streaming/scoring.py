"""Stream scoring: prediction requests read as a stream, scored with
a linear model as a column expression, published one message per request
through an exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventide.operators.scoring import TRUTH_INPUTS, LinearSpec, linear_score, numeric_input

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("query_string", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])


def read_requests(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    return spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)


def score_attribute_messages(requests: DataFrame, spec: LinearSpec, aliases: dict[str, str] | None = None,
                             key: str = "request_id") -> DataFrame:
    """Features by name from each message's attribute map; other keys (such
    as the target) are ignored. A missing or non-numeric input gives a NULL
    prediction and payload."""
    attrs = F.col("attributes")
    vals = {}
    for n in spec.inputs:
        raw = attrs.getItem(n)
        for src, dst in (aliases or {}).items():
            if dst == n:
                raw = F.coalesce(raw, attrs.getItem(src))
        vals[n] = numeric_input(raw, truth=n in TRUTH_INPUTS)
    ok = F.lit(True)
    for v in vals.values():
        ok = ok & F.coalesce(v.isNotNull() & ~F.isnan(v), F.lit(False))
    pred = F.when(ok, linear_score(spec, vals))
    return requests.select(key, F.concat(F.lit("Prediction:"), pred.cast("string")).alias("payload"),
                           pred.alias("prediction"))
