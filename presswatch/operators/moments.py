"""Per-group covariance matrices, principal component analysis (PCA) and synthetic data sampling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.aggregates import mean
from presswatch.functions.arrow import extend_schema, column_to_numpy, with_columns
from presswatch.functions.vectors import (
    DEFAULT_SEED,
    project,
    standard_normal,
    sum_over,
)
from presswatch.operators.joins import Lookup
from presswatch.operators.ordering import explode_range


def covariance(df: DataFrame, keys: Sequence[str], vector: str, size: int) -> DataFrame:
    """Compute `n_rows`, the mean `centre` and the sample `covariance` of an array column per group.

    Single-row groups have zero covariance. Each matrix row is aggregated separately, which keeps the aggregation
    buffers narrow enough for code generation.
    """
    cov_sql = ", ".join(
        f"if(min(own) = max(own), 0D, covar_samp(own, {vector}[{j}]))"
        for j in range(size)
    )
    matrix_rows = (
        df.select(*keys, vector, F.posexplode(vector).alias("index", "own"))
        .groupBy(*keys, "index")
        .agg(
            F.count("*").alias("n_rows"),
            mean("own").alias("centre"),
            F.expr(f"array({cov_sql}) AS products"),
        )
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("index", "centre", "products")))
    return (
        matrix_rows.groupBy(*keys)
        .agg(F.max("n_rows").alias("n_rows"), sorted_rows.alias("lines"))
        .selectExpr(
            *keys, "n_rows", "lines.centre AS centre", "lines.products AS covariance"
        )
    )


def _eigendecompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch)
        variances, eigenvectors = np.linalg.eigh(column_to_numpy(table, "covariance"))
        axes = eigenvectors.transpose(0, 2, 1)[:, ::-1]
        pivots = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=2)[..., None], axis=2
        )
        decomposed = with_columns(
            table,
            variances=np.maximum(variances[:, ::-1], 0),
            axes=axes * np.sign(pivots),
        )
        yield from decomposed.drop_columns("covariance").to_batches()


class PrincipalAxes:
    """Per-group PCA of an array column. The data is centered but not scaled.

    `lookup.table` holds `n_rows`, `centre`, the `variances` in descending order and the unit vectors `axes`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], vector: str, size: int):
        self._keys = keys
        self._vector = vector
        self._size = size
        moments = covariance(df, keys, vector, size)
        schema = extend_schema(
            moments.drop("covariance"),
            "variances array<double>, axes array<array<double>>",
        )
        self.lookup = Lookup(moments.mapInArrow(_eigendecompose, schema), keys)

    def explained(self, n_components: int) -> DataFrame:
        """Return explained variance per top component, for non-constant groups with more rows than components."""
        total = sum_over("variances[{i}]", self._size)
        cumulative = F.expr(
            "aggregate(slice(variances, 1, component), 0D, (sum, variance) -> sum + variance)"
        )
        variance = F.expr("variances[component - 1]")
        return (
            self.lookup.table.filter((F.col("n_rows") > n_components) & (total > 0))
            .withColumn("component", F.expr(f"explode(sequence(1, {n_components}))"))
            .select(
                *self._keys,
                "component",
                "n_rows",
                variance.alias("explained_variance"),
                (variance / total).alias("variance_ratio"),
                (cumulative / total).alias("cumulative_ratio"),
            )
        )

    def transform(self, df: DataFrame, n_components: int) -> DataFrame:
        """Project each row onto the top components as `coordinates`, and add its group's `n_rows` and `variances`."""
        coordinates = project("axes", self._vector, "centre", n_components, self._size)
        return (
            self.lookup.attach(df)
            .withColumn("coordinates", coordinates)
            .drop("centre", "axes")
        )

    def sample(self, counts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample `n_draws` vectors per group in `counts` from a normal distribution with its mean and covariance.

        Samples are numbered from 0 in `draw_no`, and each is deterministic given its group, number and the seed.
        """
        size = self._size
        id_cols = [*self._keys, "draw_no"]
        draws = explode_range(
            self.lookup.attach(counts), self._keys, "n_draws", "draw_no"
        )
        noise = {
            f"noise_{i}": standard_normal(id_cols, seed * size + i)
            * F.expr(f"sqrt(variances[{i}])")
            for i in range(size)
        }
        vector = (
            F.col("centre")[j] + sum_over(f"noise_{{i}} * axes[{{i}}][{j}]", size)
            for j in range(size)
        )
        return draws.withColumns(noise).select(
            *id_cols, F.array(*vector).alias(self._vector)
        )
