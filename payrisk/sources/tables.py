"""Reading the input tables.

Tables are Parquet (or headed CSV with a declared schema); each lives at
``<base>/<name>.parquet``. Scans stay lazy, so Catalyst prunes columns and
pushes filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV with a declared schema, values kept exactly; a missing path is an error."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payments")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Writes a result table as Parquet or as headed CSV, optionally partitioned (for example by split)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Keep surrounding white space: " TRANSFER" is a different value from "TRANSFER".
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.format(fmt).save(path)
