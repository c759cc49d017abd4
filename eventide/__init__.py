"""eventide: product analytics on Spark.

Turns tracking messages into raw, processed and cooked tables, and those tables
into KPIs, exploratory statistics, features, models, batch and stream scores,
segments, experiment readouts and recommendations. Every job is a DataFrame
plan over whole tables; the driver only ever holds model-sized results.
"""

__version__ = "0.1.0"
