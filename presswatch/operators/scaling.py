"""Per-group feature transforms: scaling, null imputation and log transforms of skewed columns.

A *scaler* is a table with one row per group and the arrays `features`, `origin` and `spread`. It maps a value to
`(value - origin) / spread`, treating a spread of 0 as 1, and can be stored and applied to new data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.aggregates import adjusted_skewness, mean, population_stddev
from presswatch.operators.joins import attach
from presswatch.operators.reshaping import collect_by_index, melt

FILL_STRATEGIES = ("column_mean", "row_mean", "zero")

_SAFE_SCALE_EXPR = "transform(spread, size -> if(size = 0, 1, size))"


def _aggregate_per_column(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per group, with each aggregate of `value` as an array in column order."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return collect_by_index(
        melt(df, keys, columns).groupBy(*keys, "index").agg(*agg_exprs),
        keys,
        list(aggregates),
    )


def _transform(
    df: DataFrame,
    params_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    template: str,
    **arrays: str,
) -> DataFrame:
    """Apply a SQL template to each column, substituting its `{value}` and its entries in the group's parameter arrays."""
    param_exprs = {
        f"_{name}_{i}": f"{array}[{i}]"
        for name, array in arrays.items()
        for i in range(len(columns))
    }
    flat_params_df = params_df.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, expr in param_exprs.items())
    )
    output_exprs = {
        column: template.format(
            value=column, **{name: f"_{name}_{i}" for name in arrays}
        )
        for i, column in enumerate(columns)
    }
    joined_df = attach(df, flat_params_df, keys, "left")
    return joined_df.selectExpr(
        *(f"{output_exprs.get(name, name)} AS {name}" for name in df.columns)
    )


def fit_standard(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fit a z-score scaler using the mean and population standard deviation."""
    scaler = _aggregate_per_column(
        df, keys, columns, origin=mean("value"), spread=population_stddev("value")
    )
    return scaler.withColumn("features", F.lit(list(columns)))


def fit_minmax(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fit a min-max scaler that maps the values in `df` to [0, 1]."""
    scaler = _aggregate_per_column(
        df, keys, columns, origin=F.min("value"), spread=F.max("value") - F.min("value")
    )
    return scaler.withColumn("features", F.lit(list(columns)))


def scale(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply a scaler without clipping. Groups missing from the scaler get nulls."""
    return _transform(
        df,
        scaler,
        keys,
        columns,
        "({value} - {origin}) / {unit}",
        origin="origin",
        unit=_SAFE_SCALE_EXPR,
    )


def unscale(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply the inverse transform of `scale`."""
    return _transform(
        df,
        scaler,
        keys,
        columns,
        "{value} * {unit} + {origin}",
        origin="origin",
        unit=_SAFE_SCALE_EXPR,
    )


def scaler_layers() -> Column:
    """Convert a scaler row to the single `scale` layer used by the model store."""
    weights = f"transform({_SAFE_SCALE_EXPR}, unit -> 1 / unit)"
    bias = f"zip_with(origin, {weights}, (start, factor) -> -start * factor)"
    return F.expr(
        f"array(struct('scale' AS kind, array({weights}) AS weights, {bias} AS bias))"
    )


def scale_by_layer(
    df: DataFrame,
    models: DataFrame,
    layers_col: str,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Apply the `scale` layer stored in `layers_col` of `models`. Groups without one get nulls."""
    arrays = {"factor": f"{layers_col}[0].weights[0]", "shift": f"{layers_col}[0].bias"}
    return _transform(
        df, models, keys, columns, "{value} * {factor} + {shift}", **arrays
    )


def impute_nulls(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    strategy: str = "column_mean",
) -> DataFrame:
    """Impute nulls with the group's column mean, the row mean or zero, and count the imputed values in `n_filled`."""
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"Unknown strategy {strategy!r}; choose one of {', '.join(FILL_STRATEGIES)}."
        )
    n_non_null = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    df = df.withColumn("_n_before", F.expr(n_non_null))
    if strategy == "column_mean":
        means = _aggregate_per_column(df, keys, columns, mean=mean("value"))
        imputed_df = _transform(
            df, means, keys, columns, "coalesce({value}, {mean})", mean="mean"
        )
    else:
        row_sum = " + ".join(f"coalesce({column}, 0)" for column in columns)
        df = df.withColumn(
            "_fill",
            F.expr(
                f"try_divide({row_sum}, _n_before)" if strategy == "row_mean" else "0D"
            ),
        )
        imputed_df = df.withColumns(
            {column: F.coalesce(column, "_fill") for column in columns}
        )
    return imputed_df.withColumn("n_filled", F.expr(f"{n_non_null} - _n_before")).drop(
        "_fill", "_n_before"
    )


def log_transform_skewed(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], threshold: float = 2.0
) -> DataFrame:
    """Apply `log10(x + |min| + 1)` to columns whose per-group skewness exceeds `threshold`, and add `n_logged`."""
    shift = F.when(adjusted_skewness("value") > threshold, F.abs(F.min("value")))
    shifts_df = _aggregate_per_column(df, keys, columns, shift=shift).withColumn(
        "n_logged", F.size(F.array_compact("shift"))
    )
    log_exprs = {
        column: F.expr(f"coalesce(log10({column} + shift[{i}] + 1), {column})")
        for i, column in enumerate(columns)
    }
    return attach(df, shifts_df, keys).withColumns(log_exprs).drop("shift")
