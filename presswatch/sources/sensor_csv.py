"""Reading sensor CSV files whose columns are defined by each file's header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.parsing import finite_or_null, parse_number, parse_thousands
from presswatch.operators.joins import attach
from presswatch.schemas import columns_ddl

_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells. Double-quoted cells may contain commas and escaped (doubled) quotes."""

    def unquote(cell: Column) -> Column:
        return F.when(
            cell.startswith('"'), F.regexp_replace(cell, '^"|"(")|"$', "$1")
        ).otherwise(cell)

    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)),
        unquote,
    )
    return F.when(line.contains('"'), unquoted_cells).otherwise(F.split(line, ","))


def read_sensor_csv(
    spark: SparkSession,
    directory: str,
    time_column: str | None = None,
    value_columns: Sequence[str] | None = None,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Read all `*.csv` files under a directory as one `reading` per line and `series_name`, with `epoch_seconds`.

    `time_column` defaults to each file's first column with a non-empty, non-numeric cell; files without one yield
    no rows. `value_columns` selects the series and defaults to all other columns. `K` means thousands, numeric times
    are read as epoch seconds, and unparseable values become null. `partition_columns` names the `key=value`
    directories to return as columns. Large files are split across tasks.
    """
    reader = spark.read.schema(columns_ddl(["value", *partition_columns], "string"))
    raw_lines = reader.text(
        directory, recursiveFileLookup=not partition_columns, pathGlobFilter="*.csv"
    )
    lines = raw_lines.filter("value != ''").select(
        *partition_columns, "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    first_block_lines = lines.filter("file_block_start = 0").withColumn(
        "number", F.monotonically_increasing_id()
    )
    headers = first_block_lines.groupBy("file_path").agg(
        F.min_by("value", "number").alias("header")
    )
    data_lines = attach(
        lines,
        headers.withColumn("names", _split_csv_line(F.col("header"))),
        ["file_path"],
    ).filter("value != header")
    cells = (
        data_lines.withColumn("cells", _split_csv_line(F.col("value")))
        .select(
            *partition_columns,
            "file_path",
            "cells",
            F.posexplode("names").alias("place", "series_name"),
        )
        .withColumn("cell", F.get("cells", F.col("place")))
    )

    is_non_numeric = (F.col("cell") != "") & parse_thousands("cell").isNull()
    time_candidates = cells.filter(
        F.col("series_name") == time_column if time_column else is_non_numeric
    )
    time_column_indices = time_candidates.groupBy("file_path").agg(
        F.min("place").alias("time_place")
    )
    series = attach(cells, time_column_indices, ["file_path"]).filter(
        "place != time_place"
    )
    if value_columns is not None:
        series = series.filter(F.col("series_name").isin(*value_columns))
    time_expr = "get(cells, time_place)"
    epoch_seconds = F.coalesce(
        F.floor(parse_number(time_expr)),
        F.expr(f"unix_seconds(try_cast({time_expr} AS timestamp))"),
    )
    parsed_df = series.withColumns(
        {"epoch_seconds": epoch_seconds, "reading": parse_thousands("cell")}
    )
    # Partition paths do not distinguish empty strings from nulls.
    partition_values = (
        F.coalesce(name, F.lit("")).alias(name) for name in partition_columns
    )
    return parsed_df.select(
        *partition_values,
        "file_path",
        "series_name",
        "epoch_seconds",
        finite_or_null("reading").alias("reading"),
    )
