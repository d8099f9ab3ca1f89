"""Versioned storage of each factory's models."""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.times import to_utc
from presswatch.operators.joins import Lookup
from presswatch.operators.ordering import repartition_by_keys
from presswatch.schemas import LAYERS_TYPE, TABLE_SCHEMAS
from presswatch.sources.parquet import read_or_empty
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import SourceLike, read_table

# Keep row groups small: readers load a whole row group into memory, and one model can take a megabyte.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}

# Detectors train concurrently, but a store supports only one writer at a time.
_save_lock = threading.Lock()


def get_latest_versions(
    versions: DataFrame, is_preferred: Column | None = None
) -> DataFrame:
    """Return the latest version and the version count for each factory and model name.

    Versions matching `is_preferred` take priority. Ties on `inserted_time` are broken by the highest version id.
    """
    sort_keys = (
        ["inserted_time", "version_id"]
        if is_preferred is None
        else [is_preferred, "inserted_time", "version_id"]
    )
    return (
        versions.groupBy("factory", "model_name")
        .agg(
            F.max(F.struct(*sort_keys, "file_id")).alias("newest"),
            F.count("*").alias("n_versions"),
        )
        .select(
            "factory",
            "model_name",
            "newest.version_id",
            "newest.file_id",
            "newest.inserted_time",
            "n_versions",
        )
    )


def output_width(layers_column: str, n_inputs: int) -> Column:
    """Return a stored model's output size for `n_inputs`, or null if a layer is incomplete or has the wrong shape."""
    n_rows = "size(layer.weights)"
    all_finite_template = "forall({}, number -> abs(number) < double('inf'))"
    n_biases = (
        f"CASE layer.kind WHEN 'scale' THEN width WHEN 'rbf' THEN 1 ELSE {n_rows} END"
    )
    is_valid_layer = (
        f"forall(layer.weights, row -> size(row) = width AND {all_finite_template.format('row')}) "
        f"AND {n_rows} > 0 AND size(layer.bias) = {n_biases} AND {all_finite_template.format('layer.bias')}"
    )
    n_outputs = (
        f"CASE WHEN layer.kind = 'scale' THEN width WHEN layer.kind = 'lstm' AND {n_rows} % 4 = 0 THEN int({n_rows} / 4) "
        f"WHEN layer.kind IN ('rbf', 'linear', 'relu', 'leaky', 'tanh') THEN {n_rows} END"
    )
    initial_width = f"if(size({layers_column}) > 0, {n_inputs}, NULL)"
    return F.expr(
        f"aggregate({layers_column}, {initial_width}, (width, layer) -> if({is_valid_layer}, {n_outputs}, NULL))"
    )


@dataclass(frozen=True)
class ModelStore:
    """Two append-only tables: `model_files` holds parameters and `model_versions` maps factories to them.

    Parameters are written before the version that references them, so readers never see a partially written model.
    Models from `inherited`, a read-only source, are visible as if they were stored here. This store's own versions
    inserted at `pinned` are treated as the latest, so a backfill training run uses the models it has just saved.
    """

    spark: SparkSession
    path: str
    inherited: SourceLike | None = None
    pinned: datetime | None = None
    # Table name prefix in the inherited source: `<family>_versions` and `<family>_files`.
    family: str = "model"

    def versions(self) -> DataFrame:
        """Return all versions, with `is_own` set to false for inherited ones."""
        return self._table("model_versions")

    def newest(self, *model_names: str) -> DataFrame:
        """Return each factory's latest version of the given models, without parameters."""
        is_preferred = self.pinned and F.col("is_own") & (
            F.col("inserted_time") == to_utc(self.pinned)
        )
        return get_latest_versions(
            self.versions().filter(F.col("model_name").isin(*model_names)), is_preferred
        ).drop("n_versions")

    def files(self) -> DataFrame:
        """Return all stored model parameters."""
        return self._table("model_files").drop("is_own")

    def pointers(self, *model_names: str) -> DataFrame:
        """Return the latest `<name>_version` and `<name>_file` ids for each factory that has all the given models."""
        id_columns = (
            F.expr(
                f"max({kind}_id) FILTER (WHERE model_name = '{name}') AS {name}_{kind}"
            )
            for name in model_names
            for kind in ("version", "file")
        )
        return self.newest(*model_names).groupBy("factory").agg(*id_columns).dropna()

    def load(self, *model_names: str) -> DataFrame:
        """Return one row per factory that has all the given models, with a layers column named after each model."""
        latest_file_ids = self.newest(*model_names).select("file_id")
        file_lookup = Lookup(
            self.files().join(latest_file_ids, "file_id", "left_semi"), ["file_id"]
        )
        # Many factories may share a few files, so partition by version rather than by file to avoid skew.
        models = repartition_by_keys(
            self.pointers(*model_names), [f"{model_names[0]}_version"]
        )
        for name in model_names:
            with_layers = file_lookup.attach(
                models.withColumnRenamed(f"{name}_file", "file_id")
            )
            models = with_layers.withColumnRenamed("layers", name).drop("file_id")
        return models.select("factory", *model_names)

    def save(self, models: DataFrame, inserted_time: datetime) -> None:
        """Append new versions. `models` has a `factory` column and a layers column named after each model."""
        save_id = uuid.uuid4().hex
        model_names = [column for column in models.columns if column != "factory"]
        typed_models = models.withColumns(
            {name: F.col(name).cast(LAYERS_TYPE) for name in model_names}
        )
        new_files = typed_models.unpivot(
            "factory", model_names, "model_name", "layers"
        ).withColumns(
            {
                "file_id": F.xxhash64(F.lit(save_id), "factory", "model_name"),
                "save_id": F.lit(save_id),
            }
        )
        with _save_lock:
            self._append("model_files", new_files)
            max_version_id = (
                self._table("model_versions").agg(F.max("version_id")).first()[0] or 0
            )
            stored_files = read_or_empty(
                self.spark, self._path("model_files"), new_files.schema
            )
            new_versions = stored_files.filter(F.col("save_id") == save_id).select(
                (F.monotonically_increasing_id() + (max_version_id + 1)).alias(
                    "version_id"
                ),
                "factory",
                "model_name",
                "file_id",
                F.lit(to_utc(inserted_time)).alias("inserted_time"),
            )
            self._append("model_versions", new_versions)

    def publish(
        self, model_name: str, target: ModelStore, inserted_time: datetime
    ) -> None:
        """Copy each factory's latest version of a model to `target`, preserving ids and skipping existing versions."""
        new_versions = materialize(
            self.newest(model_name).join(
                target.versions(), ["version_id", "file_id"], "left_anti"
            )
        )
        missing_file_ids = (
            new_versions.select("file_id")
            .distinct()
            .join(target.files(), "file_id", "left_anti")
        )
        target._append(
            "model_files", self.files().join(missing_file_ids, "file_id", "left_semi")
        )
        target._append(
            "model_versions",
            new_versions.withColumn("inserted_time", F.lit(to_utc(inserted_time))),
        )

    def _path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _table(self, table: str) -> DataFrame:
        own_df = read_or_empty(
            self.spark, self._path(table), TABLE_SCHEMAS[table]
        ).withColumn("is_own", F.lit(True))
        if self.inherited is None:
            return own_df
        inherited_df = read_table(
            self.spark, self.inherited, table.replace("model", self.family)
        )
        return own_df.unionByName(inherited_df.withColumn("is_own", F.lit(False)))

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").options(**_SMALL_ROW_GROUPS).parquet(self._path(table))
