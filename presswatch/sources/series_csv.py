"""Time series as CSV: spreadsheet-compatible exports and vibration level uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswatch.functions.parsing import finite_or_null, parse_thousands, parse_time
from presswatch.schemas import AXES, columns_ddl
from presswatch.sources.parquet import partition_overwrite_writer

BYTE_ORDER_MARK = "\ufeff"
EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

UPLOAD_SCHEMA = columns_ddl(("time", *AXES), "string")
_UNQUOTED_OPTIONS = {"quote": "", "lineSep": "\n"}


def write_series_csv(
    df: DataFrame, path: str, partition_column: str, time_column: str
) -> None:
    """Write partitioned CSV files with byte order marks, sorted by time within and across each partition's files."""
    value_columns = [
        column for column in df.columns if column not in (partition_column, time_column)
    ]
    # The CSV writer has no byte order mark option, so prepend the mark to the first column name.
    with_bom = df.select(
        F.col(time_column).alias(BYTE_ORDER_MARK + time_column),
        *value_columns,
        partition_column,
    )
    sort_columns = [partition_column, BYTE_ORDER_MARK + time_column]
    sorted_df = with_bom.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    partition_overwrite_writer(sorted_df, [partition_column]).options(
        **EXPORT_OPTIONS
    ).csv(path)


def read_series_csv(
    spark: SparkSession, path: str, schema: StructType, partition_column: str
) -> DataFrame:
    """Read the output of `write_series_csv`. In `schema`, the time column must precede the value columns."""
    return (
        spark.read.schema(schema)
        .options(**EXPORT_OPTIONS)
        .csv(path)
        .fillna("", [partition_column])
        .select(schema.names)
    )


def explode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Explode each upload's `file_text` into one row per line, stripping any leading byte order mark."""
    text = F.regexp_replace("file_text", f"^{BYTE_ORDER_MARK}", "")
    return uploads.select(
        "upload_id", "file_path", F.explode(F.split(text, "\r?\n")).alias("line")
    )


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all CSV lines under a directory, with the path hash as upload id. Large files are split across tasks."""
    lines = spark.read.text(directory, recursiveFileLookup=True, pathGlobFilter="*.csv")
    path = F.col("_metadata.file_path")
    return lines.select(
        F.xxhash64(path).alias("upload_id"),
        path.alias("file_path"),
        F.col("value").alias("line"),
    )


def parse_level_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return parsed levels (one row per line and axis) and rejected lines, skipping headers and empty lines."""
    header = ",".join(StructType.fromDDL(UPLOAD_SCHEMA).names)
    lines = lines.filter(~F.col("line").isin("", header))
    parsed_lines = lines.withColumn(
        "cells", F.from_csv("line", UPLOAD_SCHEMA, _UNQUOTED_OPTIONS)
    )
    timestamp = F.when(
        F.regexp_count("line", F.lit(",")) == header.count(","),
        parse_time("cells.time"),
    )
    levels = (
        parsed_lines.select(
            "upload_id",
            F.unix_seconds(timestamp).alias("epoch_seconds"),
            *(parse_thousands(f"cells.{axis}").alias(axis) for axis in AXES),
        )
        .unpivot(["upload_id", "epoch_seconds"], list(AXES), "axis", "level")
        .dropna(subset="epoch_seconds")
        .withColumn("level", finite_or_null("level"))
    )
    return levels, parsed_lines.filter(timestamp.isNull()).drop("cells")
