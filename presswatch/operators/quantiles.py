"""Exact interpolated quantiles for groups of any size.

Spark's `percentile` counts equal values before the shuffle, but one task then holds all distinct values of a group.
That works for low-resolution sensors. For high-cardinality groups, histograms first narrow down a bracket around the
target rank. Clamping all values to that bracket preserves the order statistics inside it and leaves few distinct
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.operators.joins import Lookup, attach
from presswatch.operators.reshaping import melt
from presswatch.session import limit

_BINS = 4096


def approx_quantiles(
    value_col: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Estimate quantiles with a KLL sketch, sized so that `rank_error` is about ten standard errors."""
    sketch = f"kll_sketch_agg_double({value_col}, {round(12 / rank_error)})"
    ranks = ", ".join(f"{p!r}D" for p in probabilities)
    return F.expr(
        f"if(count({value_col}) > 0, kll_sketch_get_quantile_double({sketch}, array({ranks})), NULL)"
    )


class GroupQuantiles:
    """Compute exact quantiles per group.

    High-cardinality groups are detected once, so an instance can be reused for `df` or any subset of its rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], columns: Sequence[str]):
        self._keys = keys
        self._max_values = limit(df.sparkSession, "maxGroupValues")
        self._large = None
        candidate_groups = (
            df.groupBy(*keys)
            .count()
            .filter(F.col("count") > self._max_values)
            .drop("count")
        )
        if candidate_groups.isEmpty():
            return
        bounds = (
            melt(attach(df, candidate_groups, keys), keys, columns)
            .groupBy(*keys, "index")
            .agg(
                F.expr("array(min(value), max(value)) AS extent"),
                F.approx_count_distinct("value").alias("n_values"),
            )
            .groupBy(*keys)
            .agg(
                F.max("n_values").alias("n_values"),
                *(
                    F.expr(f"max(if(index = {i}, extent, NULL)) AS _{name}_extent")
                    for i, name in enumerate(columns)
                ),
            )
        )
        large_groups = Lookup(
            bounds.filter(F.col("n_values") > self._max_values).drop("n_values"), keys
        )
        self._large = None if large_groups.table.isEmpty() else large_groups

    def of(
        self,
        df: DataFrame,
        columns: Sequence[str],
        probabilities: Sequence[float],
        extra_aggs: Sequence[Column] = (),
    ) -> DataFrame:
        """Return one row per group with a `<column>_quantiles` array per column, plus any `extra_aggs`."""

        def build_quantiles_sql(index: int, column: str) -> str:
            if self._large is None:
                return f"percentile({column}, array({', '.join(f'{p!r}D' for p in probabilities)}))"
            # Small groups have null brackets, which `least` and `greatest` skip.
            clamp_sql = "if({0} IS NULL, NULL, least(greatest({0}, _low_{1}_{2}), _high_{1}_{2}))"
            exprs = (
                f"percentile({clamp_sql.format(column, index, j)}, {p!r}D)"
                for j, p in enumerate(probabilities)
            )
            return f"if(count({column}) > 0, array({', '.join(exprs)}), NULL)"

        if self._large is not None:
            df = attach(
                df, self._brackets(df, columns, probabilities), self._keys, "left"
            )
        agg_exprs = (
            F.expr(f"{build_quantiles_sql(i, name)} AS {name}_quantiles")
            for i, name in enumerate(columns)
        )
        return df.groupBy(*self._keys).agg(*agg_exprs, *extra_aggs)

    def _brackets(
        self, df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
    ) -> DataFrame:
        """Narrow each large group's brackets until none contains more than `maxGroupValues` values.

        The bounds are returned as `_low_<column index>_<probability index>` and `_high_...` columns.
        """
        series_keys = [*self._keys, "index"]
        values = melt(self._large.attach(df, "left_semi"), self._keys, columns).dropna(
            subset="value"
        )
        bounds = melt(
            self._large.table, self._keys, [f"_{column}_extent" for column in columns]
        )
        initial = bounds.selectExpr(*series_keys, "value[0] AS low", "value[1] AS high")
        brackets = Lookup(
            initial.select(
                "*", F.posexplode(F.lit(list(probabilities))).alias("share_no", "share")
            ),
            series_keys,
        )
        while True:
            brackets = Lookup(
                self._narrow(
                    brackets.attach(values), [*series_keys, "share_no", "share"]
                ),
                series_keys,
            )
            if brackets.table.filter(F.col("n_inside") > self._max_values).isEmpty():
                break
        bound_exprs = (
            F.expr(
                f"max({bound}) FILTER (WHERE index = {i} AND share_no = {j}) AS _{bound}_{i}_{j}"
            )
            for i in range(len(columns))
            for j in range(len(probabilities))
            for bound in ("low", "high")
        )
        return brackets.table.groupBy(*self._keys).agg(*bound_exprs)

    @staticmethod
    def _narrow(bracketed_df: DataFrame, bracket_keys: Sequence[str]) -> DataFrame:
        """Shrink each bracket to the bin, or the gap between two bins, that contains the target rank."""
        bin_no = F.expr(
            f"CASE WHEN value < low THEN -1 WHEN value > high THEN {_BINS + 1} WHEN value = low THEN 0 "
            f"ELSE floor((value - low) / (high - low) * {_BINS}) END"
        )
        bins = bracketed_df.groupBy(*bracket_keys, bin_no).agg(
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            F.count("*").alias("n"),
        )
        bracket_window = Window.partitionBy(*bracket_keys)
        rank_exprs = {
            "rank": F.col("share") * (F.sum("n").over(bracket_window) - 1),
            "n_so_far": F.sum("n").over(bracket_window.orderBy("least")),
        }
        return (
            bins.withColumns(rank_exprs)
            .filter("n_so_far > floor(rank) AND n_so_far - n <= ceil(rank)")
            .groupBy(*bracket_keys)
            .agg(
                F.expr("if(count(*) = 1, min(least), min(most)) AS low"),
                F.expr("if(count(*) = 1, max(most), max(least)) AS high"),
                F.expr(
                    "if(count(*) = 1 AND min(least) < max(most), sum(n), 0) AS n_inside"
                ),
            )
        )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles of several columns per group; see `GroupQuantiles.of`. Scans `df` more than once."""
    return GroupQuantiles(df, keys, columns).of(df, columns, probabilities, extra_aggs)
