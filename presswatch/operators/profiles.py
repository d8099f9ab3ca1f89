"""Descriptive statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions.aggregates import (
    TOLERANCE,
    adjusted_skewness,
    correlation,
    mean,
    sample_deviation,
)
from presswatch.operators.joins import Lookup, join_on
from presswatch.operators.quantiles import group_quantiles, approx_quantiles
from presswatch.operators.reshaping import column_name, melt

QUARTILES = (0.25, 0.5, 0.75)

# Approximate quartiles stay within this normalised rank error; distinct counts have a standard error of 0.8%.
_RANK_ERROR = 0.005
_DISTINCT_SKETCH_BITS = 14


def _summarise(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute `n_values` and the given aggregates of `value` per group and column `index`."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        melt(df, keys, columns)
        .groupBy(*keys, "index")
        .agg(F.count("value").alias("n_values"), *agg_exprs)
    )


def _five_number_summary(quartiles_col: str) -> list[Column | str]:
    return [
        "min_value",
        *(F.col(quartiles_col)[i].alias(f"q{25 * (i + 1)}") for i in range(3)),
        "max_value",
    ]


def describe(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per group and column."""
    min_max = {"min_value": F.min("value"), "max_value": F.max("value")}
    stats = _summarise(
        df,
        keys,
        columns,
        mean_value=mean("value"),
        std_value=sample_deviation("value"),
        **min_max,
    )
    quartiles = melt(
        group_quantiles(df, keys, columns, QUARTILES),
        keys,
        [f"{column}_quantiles" for column in columns],
    )
    return join_on(stats, quartiles, [*keys, "index"]).select(
        *keys,
        column_name(columns).alias(name_col),
        "n_values",
        "mean_value",
        "std_value",
        *_five_number_summary("value"),
    )


def describe_approx(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Return the exact count, mean, min and max with approximate quartiles and distinct count.

    Memory use per group is bounded.
    """

    def build_sketch_agg(column: str) -> Column:
        hll_sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_DISTINCT_SKETCH_BITS})"
        quartiles = approx_quantiles(column, QUARTILES, _RANK_ERROR).alias("quartiles")
        return F.struct(
            quartiles, F.expr(f"hll_sketch_estimate({hll_sketch}) AS n_distinct")
        ).alias(column)

    # Aggregate sketches before melting: with a group per column, Spark would soon fall back to sort-based aggregation.
    approx_stats = melt(
        df.groupBy(*keys).agg(*map(build_sketch_agg, columns)), keys, columns
    )
    min_max = {"min_value": F.min("value"), "max_value": F.max("value")}
    exact_stats = _summarise(df, keys, columns, mean_value=mean("value"), **min_max)
    return join_on(
        exact_stats.filter("n_values > 0"), approx_stats, [*keys, "index"]
    ).select(
        *keys,
        column_name(columns).alias(name_col),
        "n_values",
        "mean_value",
        *_five_number_summary("value.quartiles"),
        "value.n_distinct",
    )


def skewness_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Return the non-null count and bias-adjusted skewness per group and column."""
    stats = _summarise(df, keys, columns, skewness=adjusted_skewness("value"))
    return stats.select(
        *keys, column_name(columns).alias(name_col), "n_values", "skewness"
    )


def null_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return row and null counts per group and column, plus the number of columns with nulls in each group."""
    null_counts = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(F.expr(f"count_if({column} IS NULL) AS {column}") for column in columns),
    )
    return (
        null_counts.withColumn(
            "columns_with_missing",
            F.expr(" + ".join(f"int({column} > 0)" for column in columns)),
        )
        .unpivot(
            [*keys, "n_rows", "columns_with_missing"],
            list(columns),
            "column_name",
            "n_missing",
        )
        .select(*keys, "column_name", "n_rows", "n_missing", "columns_with_missing")
    )


def duplicate_profile(
    df: DataFrame, keys: Sequence[str], unique_key: Sequence[str], time_col: str
) -> DataFrame:
    """Count rows, exact duplicates, duplicate `unique_key` values and distinct timestamps per group.

    `unique_key` must include `time_col`. The three distinct counts are hierarchical, so each is rolled up from the
    previous one instead of expanding the input.
    """
    by_row = df.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))
    by_key = by_row.groupBy(*dict.fromkeys([*unique_key, *keys])).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    by_time = by_key.groupBy(time_col, *keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count("*").alias("n_keys"),
    )
    return by_time.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(n_rows - n_distinct) AS repeated_rows"),
        F.expr("sum(n_rows - n_keys) AS repeated_keys"),
        F.count(time_col).alias("distinct_times"),
    )


def class_balance(df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Return the row count and percentage of each class within each group."""
    counts = df.groupBy(*keys, label_col).agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "percent",
        100 * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*keys)),
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str, bins: int = 20
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    If min equals max, the range is padded by 0.5 on each side.
    """
    df = df.filter(F.col(value_col).isNotNull())
    padding = f"if(min({value_col}) = max({value_col}), 0.5D, 0D)"
    bounds = Lookup(
        df.groupBy(*keys).agg(
            F.expr(f"min({value_col}) - {padding} AS low"),
            F.expr(f"max({value_col}) + {padding} AS high"),
        ),
        keys,
    )
    bin_no = F.expr(
        f"int(least(floor(try_divide({bins} * ({value_col} - low), high - low) + {TOLERANCE}), {bins - 1}))"
    )
    counts = bounds.attach(df).groupBy(*keys, bin_no.alias("bin_no")).count()
    all_bins = bounds.table.withColumn(
        "bin_no", F.expr(f"explode(sequence(0, {bins - 1}))")
    )
    return join_on(all_bins, counts, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        f"low + bin_no * (high - low) / {bins} AS bin_low",
        f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
        f"coalesce(count, 0) AS {count_col}",
    )


def field_correlations(
    records: DataFrame, keys: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Return field pairs whose absolute Pearson correlation exceeds `threshold`, using records that have both fields.

    Each record stores its values in the `fields` map. Pairs are generated and partially aggregated in the same task,
    so only one partial aggregate per pair is shuffled.
    """
    return (
        records.select(*keys, F.sort_array(F.map_entries("fields")).alias("entries"))
        .select(*keys, "entries", F.posexplode("entries").alias("index", "a"))
        .select(
            *keys, "a", F.expr("explode(slice(entries, index + 2, size(entries))) AS b")
        )
        .groupBy(
            *keys, F.col("a.key").alias("field_a"), F.col("b.key").alias("field_b")
        )
        .agg(
            F.count("*").alias("n_records"),
            correlation("a.value", "b.value").alias("correlation"),
        )
        .filter(F.abs("correlation") > threshold)
    )
