import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import prep as P
from eventide.operators.scoring import (NATALITY_PMML, linear_score, read_pmml, request_features,
                                        score_requests, write_pmml)
from eventide.plans.requests import score_request_stream
from eventide.streaming.scoring import REQUEST_SCHEMA


def test_published_model_single_prediction(spark):
    spec = read_pmml(NATALITY_PMML)
    row = spark.createDataFrame([(2000, 1, 0, 30, 28, 40, 1, True)],
                                "year int, plurality int, apgar_5min int, mother_age int, father_age int, "
                                "gestation_weeks int, ever_born int, mother_married boolean")
    got = row.select(linear_score(spec).alias("p")).first()["p"]
    assert got == pytest.approx(7.546830, abs=1e-6)


def test_missing_numeric_gives_null_and_missing_category_adds_nothing(spark):
    spec = read_pmml(NATALITY_PMML)
    rows = spark.createDataFrame(
        [(2000, 1, 0, 30, 28, 40, 1, None), (2000, None, 0, 30, 28, 40, 1, True)],
        "year int, plurality int, apgar_5min int, mother_age int, father_age int, "
        "gestation_weeks int, ever_born int, mother_married boolean")
    got = [r["p"] for r in rows.select(linear_score(spec).alias("p")).collect()]
    assert got[0] == pytest.approx(7.546830 - 0.26494217739205655, abs=1e-6)
    assert got[1] is None


def test_other_model_types_are_rejected(tmp_path):
    path = tmp_path / "tree.pmml"
    path.write_text('<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3"><Header/>'
                    '<DataDictionary/><TreeModel functionName="regression"/></PMML>')
    with pytest.raises(ValueError):
        read_pmml(str(path))


def test_pmml_round_trip(spark, default_store):
    spec = read_pmml(NATALITY_PMML)
    again = read_pmml(write_pmml(spark, spec, f"{default_store}/models/m.pmml"), spark)
    assert again.intercept == spec.intercept and again.numeric == spec.numeric
    assert again.categorical == spec.categorical


def test_assign_group_threshold(spark):
    rows = spark.createDataFrame([(7.999,), (8.0,), (None,)], "s double")
    got = [r["g"] for r in rows.select(P.assign_group(F.col("s"), 8.0).alias("g")).collect()]
    assert got == ["Treatment", "Control", None]


def test_requests_from_body_or_query_string(spark):
    spec = read_pmml(NATALITY_PMML)
    body = ('{"year": 2000, "plurality": 1, "apgar_5min": 0, "mother_age": 30, "father_age": 28, '
            '"gestation_weeks": 40, "ever_born": 1, "mother_married": 1}')
    qs = "year=2000&plurality=1&apgar_5min=0&mother_age=30&father_age=28&gestation_weeks=40&ever_born=1&married=true"
    bad = body.replace('"mother_age": 30', '"mother_age": "n/a"')
    # a truncated body falls back to the query string; here there is none
    rows = spark.createDataFrame([("a", body, None), ("b", None, qs), ("c", bad, None), ("d", body[:20], None)],
                                 "request_id string, body string, query_string string")
    feats = request_features(F.col("body"), F.col("query_string"), None, spec.inputs, {"married": "mother_married"})
    out = {r["request_id"]: r for r in score_requests(rows, spec, feats, binary={"mother_married"}).collect()}
    assert out["a"]["success"] and out["a"]["prediction"] == pytest.approx(7.546830, abs=1e-6)
    assert out["b"]["success"] and out["b"]["prediction"] == pytest.approx(7.546830, abs=1e-6)
    assert not out["c"]["success"] and out["c"]["prediction"] is None
    assert not out["d"]["success"]


def test_request_stream_reads_a_table_of_several_files(spark, tables):
    # made-up requests for the test
    rows = [(str(i), None, channel, "natality", None, None, {"year": "2000"}) for i, channel in enumerate(["stream", "stream", "http"])]
    folder = tables(score_requests=spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(3))
    got = score_request_stream(spark, folder).collect()
    assert sorted((r.request_id, r.prediction) for r in got) == [("0", None), ("1", None)]
