"""Trip spending report jobs over ``taxi_trips`` with the ``payment_codes``
dimension: monthly spend by cleaned payment type, totals, cash/credit split,
a drill-down from a given year and a preview of the largest trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventide.operators import prep as P
from eventide.operators.joins import canonicalize
from eventide.session import use_utc
from eventide.sources.tables import read_table

MONEY = "decimal(38,2)"


def trips(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "taxi_trips")


def _exact(amount: str) -> F.Column:
    """Amounts summed as decimals (exact), rounded to cents on output."""
    return F.col(amount).cast("decimal(38,10)")


def typed_trips(spark, folder):
    t = trips(spark, folder).where(F.col("total_amount").isNotNull())
    codes = read_table(spark, folder, "payment_codes")
    t = canonicalize(t, "payment_type", codes, "raw_code", "payment_clean", "type")
    return t.select(F.date_format("pickup_datetime", "yyyy-MM").alias("date"), "type", "total_amount")


def taxi_monthly_spend(spark, folder):
    return (typed_trips(spark, folder).groupBy("date", "type")
            .agg(F.round(F.sum(_exact("total_amount")), 2).cast("double").alias("amount")))


def taxi_monthly_total(spark, folder):
    monthly = taxi_monthly_spend(spark, folder)
    return monthly.groupBy("date").agg(F.round(F.sum(F.col("amount").cast(MONEY)), 2).cast("double").alias("amount"))


def taxi_cash_credit_split(spark, folder):
    t = typed_trips(spark, folder)
    amt = _exact("total_amount")
    zero = F.lit(0).cast("decimal(38,10)")
    return (t.groupBy("date").agg(
        F.sum(F.when(F.col("type") == "Cash", amt).otherwise(zero)).alias("cash"),
        F.sum(F.when(F.col("type") == "Credit", amt).otherwise(zero)).alias("credit"),
        F.sum(F.when(F.col("type").isin("Cash", "Credit"), zero).otherwise(amt)).alias("other"))
        .select("date", *[F.round(c, 2).cast("double").alias(c) for c in ("cash", "credit", "other")]))


def taxi_spend_since_year(spark, folder, year=2012):
    return P.since_year(taxi_monthly_spend(spark, folder), "date", year)


def taxi_largest_trips(spark, folder, n=5):
    t = trips(spark, folder).where(F.col("total_amount").isNotNull())
    top = t.orderBy(F.col("total_amount").desc(), F.col("trip_id")).limit(n)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("trip_id"))  # over the n kept rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "trip_id", "pickup_datetime",
                      "payment_type", "total_amount")
