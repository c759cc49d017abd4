"""File and table sinks.

Every writer commits through Spark's file committer, so a failed task or a
lost executor leaves no partial output behind, and a job rerun with
``mode="overwrite"`` replaces exactly what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | tuple[str, ...] = ()) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True,
              single_file: bool = False, mode: str = "overwrite") -> str:
    """CSV with an optional header and no row index. ``single_file`` funnels
    the output through one task; use it only for report-sized frames."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", str(header).lower()).csv(path)
    return path


def write_table(df: DataFrame, path: str, schema=None, mode: str = "append",
                partition_by: list[str] | tuple[str, ...] = ()) -> str:
    """Create the table on first use, then append rows of a declared schema.

    The table is a Parquet folder; ``schema`` (a StructType) fixes column
    names, order and types so every append agrees with the first one.
    """
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return write_parquet(df, path, mode=mode, partition_by=partition_by)


def non_empty_lines(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One text line per message with a non-empty payload.

    Bytes that are not valid UTF-8 are replaced, so every line is text."""
    return (messages
            .where(F.col(payload).isNotNull() & (F.length(payload) > 0))
            .select(F.make_valid_utf8(F.col(payload).cast("string")).alias("line")))


def append_log(lines: DataFrame, path: str, mode: str = "append") -> str:
    """Write a one-column frame of lines as plain text files."""
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode(mode).text(path)
    return path
