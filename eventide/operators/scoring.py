"""Scoring with exported models.

A linear or logistic model is a column expression: intercept plus numeric
terms plus indicator terms for categorical values. Scoring is therefore a
projection inside whole-stage code generation, with no Python per row. Model
files are read once on the driver; only their coefficients enter the plan.
"""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.session import write_text

RESOURCES = os.path.join(os.path.dirname(os.path.dirname(__file__)), "resources")
NATALITY_PMML = os.path.join(RESOURCES, "natality.pmml")


@dataclass
class LinearSpec:
    """intercept + sum(numeric[name] * x) + sum(categorical[(name, value)] if x == value)."""
    intercept: float
    numeric: dict[str, float] = field(default_factory=dict)
    categorical: dict[tuple[str, str], float] = field(default_factory=dict)
    target: str | None = None
    link: str = "identity"  # or "logit"

    @property
    def inputs(self) -> list[str]:
        names = list(self.numeric)
        names += [n for n, _ in self.categorical if n not in names]
        return names


def read_pmml(path: str, spark: SparkSession | None = None) -> LinearSpec:
    """Coefficients of a PMML RegressionModel. Other model types are rejected.

    With ``spark`` the file is read from the store that Spark resolves ``path``
    to, else from the local disk, as for models that come with this package."""
    root = ET.fromstring(spark.read.text(path, wholetext=True).first()[0].encode()) if spark else ET.parse(path).getroot()
    ns = root.tag[: root.tag.index("}") + 1] if root.tag.startswith("{") else ""
    models = [el for el in root if el.tag.startswith(ns) and el.tag[len(ns):] not in
              ("Header", "DataDictionary", "MiningBuildTask", "TransformationDictionary", "Extension")]
    if len(models) != 1 or models[0].tag != ns + "RegressionModel":
        kinds = [m.tag[len(ns):] for m in models]
        raise ValueError(f"only a single RegressionModel is supported, found {kinds}")
    model = models[0]
    fn = model.get("functionName")
    link = {"regression": "identity", "classification": "logit"}.get(fn)
    if link is None:
        raise ValueError(f"unsupported functionName {fn!r}")
    if fn == "classification" and model.get("normalizationMethod", "logit") != "logit":
        raise ValueError("only logit-normalised classification models are supported")
    tables = model.findall(ns + "RegressionTable")
    if not tables:
        raise ValueError("RegressionModel without a RegressionTable")
    table = tables[0]
    spec = LinearSpec(intercept=float(table.get("intercept", "0")), link=link)
    for p in table.findall(ns + "NumericPredictor"):
        if int(p.get("exponent", "1")) != 1:
            raise ValueError("only exponent 1 numeric predictors are supported")
        spec.numeric[p.get("name")] = float(p.get("coefficient"))
    for p in table.findall(ns + "CategoricalPredictor"):
        spec.categorical[(p.get("name"), p.get("value"))] = float(p.get("coefficient"))
    for mf in model.iter(ns + "MiningField"):
        if mf.get("usageType") in ("target", "predicted"):
            spec.target = mf.get("name")
    return spec


def write_pmml(spark: SparkSession, spec: LinearSpec, path: str, description: str = "") -> str:
    """Export a linear or logistic spec as a PMML 4.3 RegressionModel, to any store that Spark writes to."""
    fn = "regression" if spec.link == "identity" else "classification"
    lines = ['<?xml version="1.0" encoding="UTF-8"?>',
             '<PMML xmlns="http://www.dmg.org/PMML-4_3" version="4.3">',
             f'  <Header description="{description}"/>',
             f'  <RegressionModel functionName="{fn}"'
             + (' normalizationMethod="logit">' if fn == "classification" else ">"),
             "    <MiningSchema>"]
    if spec.target:
        lines.append(f'      <MiningField name="{spec.target}" usageType="target"/>')
    lines += [f'      <MiningField name="{n}"/>' for n in spec.inputs]
    lines += ["    </MiningSchema>", f'    <RegressionTable intercept="{spec.intercept!r}">']
    lines += [f'      <NumericPredictor name="{n}" coefficient="{c!r}"/>' for n, c in spec.numeric.items()]
    lines += [f'      <CategoricalPredictor name="{n}" value="{v}" coefficient="{c!r}"/>'
              for (n, v), c in spec.categorical.items()]
    lines += ["    </RegressionTable>", "  </RegressionModel>", "</PMML>"]
    write_text(spark, path, "\n".join(lines) + "\n")
    return path


def _category_match(x: Column, value: str) -> Column:
    v = value.strip().lower()
    if v in ("true", "1"):
        return F.coalesce(x.cast("string").isin("true", "1", "1.0"), F.lit(False))
    if v in ("false", "0"):
        return F.coalesce(x.cast("string").isin("false", "0", "0.0"), F.lit(False))
    return F.coalesce(x.cast("string") == F.lit(value), F.lit(False))


def linear_score(spec: LinearSpec, inputs: dict[str, Column] | None = None) -> Column:
    """The model as one column. A NULL numeric input gives NULL; a
    NULL or non-matching category adds nothing."""
    col = (lambda n: inputs[n]) if inputs else (lambda n: F.col(n))
    z = F.lit(spec.intercept)
    for name, coef in spec.numeric.items():
        z = z + F.lit(coef) * col(name).cast("double")
    for (name, value), coef in spec.categorical.items():
        z = z + F.when(_category_match(col(name), value), F.lit(coef)).otherwise(F.lit(0.0))
    if spec.link == "logit":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return z


def score_pmml(df: DataFrame, path: str, actual: str | None = None,
               out: str = "predicted") -> DataFrame:
    """Apply a PMML regression model to a table."""
    spec = read_pmml(path)
    cols = [F.col(c) for c in df.columns]
    if actual:
        cols.append(F.col(actual).cast("double").alias("actual_" + actual.split("_")[0]))
    return df.select(*cols, linear_score(spec).alias(out))


def request_features(body: Column, query_string: Column, attributes: Column | None,
                     names: list[str], aliases: dict[str, str] | None = None) -> Column:
    """A map of feature text by name for a prediction request: the JSON
    body when it is an object, else the ``k=v&...`` query string, else the
    attribute map. ``aliases`` renames incoming keys (e.g. married)."""
    doc = F.try_parse_json(body)
    body_ok = doc.isNotNull() & body.rlike(r"^[ \t\r\n]*\{")
    from_body = F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]),
        F.array(*[_body_value(doc, n, aliases) for n in names]))
    qs = F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]),
        F.array(*[_query_value(query_string, n, aliases) for n in names]))
    out = F.when(body_ok, from_body).when(query_string.isNotNull(), qs)
    if attributes is not None:
        out = out.when(attributes.isNotNull(), _alias_map(attributes, aliases))
    return out


def _body_value(doc: Column, name: str, aliases: dict[str, str] | None) -> Column:
    keys = [name] + [a for a, target in (aliases or {}).items() if target == name]
    vals = [F.try_variant_get(doc, "$." + k, "string") for k in keys]
    return F.coalesce(*vals) if len(vals) > 1 else vals[0]


def _query_value(query_string: Column, name: str, aliases: dict[str, str] | None) -> Column:
    """The first value of a key; a repeated key is not an error."""
    def first(key: str) -> Column:
        pairs = F.filter(F.split(query_string, "&"), lambda x: x.startswith(key + "="))
        return F.substr(F.get(pairs, F.lit(0)), F.lit(len(key) + 2))

    return F.coalesce(*[first(k) for k in [name] + [a for a, target in (aliases or {}).items() if target == name]])


def _alias_map(m: Column, aliases: dict[str, str] | None) -> Column:
    if not aliases:
        return m
    for src, dst in aliases.items():
        m = F.when(m.getItem(dst).isNull() & m.getItem(src).isNotNull(),
                   F.map_concat(F.map_filter(m, lambda k, v: k != F.lit(src)),
                                F.create_map(F.lit(dst), m.getItem(src)))).otherwise(m)
    return m


TRUTH_INPUTS = {"mother_married"}  # may come as true or false


def numeric_input(text: Column, truth: bool = False) -> Column:
    """Finite decimal text to double, and true/false to 1/0 where ``truth`` is
    allowed; anything else (Infinity, 2000d, hexadecimal) is NULL."""
    t = F.trim(text)
    number = F.when(t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
    number = F.when(F.abs(number) < float("inf"), number)
    if not truth:
        return number
    return F.when(F.lower(t) == "true", F.lit(1.0)).when(F.lower(t) == "false", F.lit(0.0)).otherwise(number)


def score_requests(requests: DataFrame, spec: LinearSpec, features: Column,
                   binary: set[str] | None = None, key: str = "request_id") -> DataFrame:
    """``(key, prediction, success)`` per request. success is false when an
    input is missing or not a number (or not 0/1 for ``binary`` inputs)."""
    vals = {n: numeric_input(features.getItem(n), truth=n in TRUTH_INPUTS) for n in spec.inputs}
    ok = F.lit(True)
    for n, v in vals.items():
        good = v.isNotNull() & ~F.isnan(v)
        if binary and n in binary:
            good = good & v.isin(0.0, 1.0)
        ok = ok & F.coalesce(good, F.lit(False))
    pred = linear_score(spec, {n: vals[n] for n in spec.inputs})
    return requests.select(key, F.when(ok, pred).alias("prediction"), ok.alias("success"))
