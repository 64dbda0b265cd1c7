"""Delimited and line-oriented text sources and sinks, and SQL over named frames."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = False,
             header: bool = True) -> DataFrame:
    """Header CSV from a file, folder or store URI; columns stay text unless typed or inferred."""
    reader = spark.read.option("header", header)
    if schema:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", null_token: str | None = None,
                   comment: str | None = None, whitespace: bool = False) -> DataFrame:
    """Headerless records; extra fields are ignored.

    ``whitespace`` splits on runs of spaces or tabs (text after a tab-led
    comment can be cut with ``comment``); ``null_token`` (for example '?')
    reads as NULL. Fields are cast to the schema with ``try_cast``.
    """
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    if not whitespace:
        reader = spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE")
        if null_token is not None:
            reader = reader.option("nullValue", null_token)
        if comment is not None:
            reader = reader.option("comment", comment)
        return reader.csv(path)
    line = F.col("value")
    if comment is not None:
        line = F.substring_index(line, comment, 1)
    parts = F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s+")
    cols = []
    for i, (name, typ) in enumerate(fields):
        v = F.try_element_at(parts, F.lit(i + 1))
        if null_token is not None:
            v = F.when(v != null_token, v)
        cols.append(v.try_cast(typ).alias(name))
    return spark.read.text(path).where(F.length(F.trim("value")) > 0).select(*cols)


def read_lines(spark: SparkSession, path: str, drop_header: bool = False) -> DataFrame:
    """One row per line over a path or glob.

    ``drop_header`` drops every line equal to the first line of the file whose
    path comes first.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    files = sorted(lines.inputFiles()) if drop_header else []
    first = spark.read.text(unquote(files[0])).first() if files else None
    return lines.where(F.col("line") != first["value"]) if first else lines


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    partition_by: Sequence[str] = ()) -> None:
    """CSV or TSV export to a folder that doesn't exist yet."""
    df.write.mode("errorifexists").partitionBy(*partition_by).option("sep", sep).option("header", header).csv(path)


def write_report(df: DataFrame, path: str, template: str, cols: Sequence[str | Column],
                 order: Sequence[str | Column] = ()) -> None:
    """One formatted text line per row (``format_string`` template), optionally sorted."""
    out = df.orderBy(*order) if order else df
    out.select(F.format_string(template, *cols).alias("value")).write.mode("errorifexists").text(path)


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
