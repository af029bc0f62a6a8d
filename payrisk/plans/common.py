"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources.tables import read_table


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payments")


def nn_sql(c: str) -> str:
    """DuckDB: the column as a double with NaN turned into null."""
    return f"CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def describe_sql(source: str, columns: list[str]) -> str:
    """DuckDB SQL of :func:`payrisk.operators.profile.describe` over ``source``."""
    parts = []
    for c in columns:
        v = f"CASE WHEN {c} IS NULL OR isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"""SELECT '{c}' AS "column", count({v}) AS count, avg({v}) AS mean,
  CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min,
  quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75,
  max({v}) AS max FROM {source}""")
    return "\nUNION ALL\n".join(parts)
