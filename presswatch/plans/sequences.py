"""Jobs that turn the change topic into cleansed series and training windows, and train and score a GAN on them."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.concurrency import run_concurrently
from presswatch.functions.times import DEFAULT_AS_OF, run_date
from presswatch.learning.adversarial import NETWORK_NAMES, train_adversarial
from presswatch.learning.scoring import RECONSTRUCTED_WINDOW, apply_models
from presswatch.operators.cleaning import drop_sentinels
from presswatch.operators.ordering import number_rows
from presswatch.operators.outliers import mask_tails
from presswatch.operators.reshaping import union_by_name
from presswatch.operators.scaling import impute_nulls, fit_minmax, fit_standard, scale
from presswatch.operators.series import mean_by_time, regular_index
from presswatch.operators.windows import WINDOW_SIZE, rolling_windows, unroll_windows
from presswatch.plans.inputs import EXCLUDED_MACHINES, HEADER_LINE
from presswatch.schemas import SENSORS
from presswatch.sources.changes import decode_changes
from presswatch.sources.scratch import materialize
from presswatch.sources.series_csv import read_series_csv, write_series_csv
from presswatch.sources.tables import Source, SourceLike, read_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike

# Sensors exported as time series. The GAN is trained on the first one by default.
SERIES_SENSORS = (
    "plasticizing_time",
    "max_switch_over_pressure",
    "cycle_time",
    "max_injection_pressure",
    "barrel_temperature_6",
)
ADVERSARIAL_EPOCHS = 1000

_FACTORY_KEY = ["factory"]


def extract_shots_from_changes(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode change messages into shots and drop header rows. Malformed messages go to `quarantine/changes`."""
    decoded = materialize(decode_changes(messages))
    warehouse.zone("quarantine/changes").append(
        decoded.filter("rejected"), first_by="sent_at"
    )
    return drop_sentinels(decoded.filter("NOT rejected"), HEADER_LINE)


def _read_masked_readings(
    spark: SparkSession,
    source: SourceLike,
    warehouse: Warehouse,
    sensors: Sequence[str],
) -> DataFrame:
    """Read the given sensors from the change topic and set values in the distribution tails to null.

    Drops duplicate messages, incomplete shots, and shots with an excluded or empty machine name.
    """
    shots = extract_shots_from_changes(
        read_table(spark, source, "shot_changes"), warehouse
    )
    valid_shots = drop_sentinels(
        shots, {"machine_name": [*EXCLUDED_MACHINES, ""]}
    ).dropna(subset=["shot_time", *SENSORS])
    readings = materialize(
        valid_shots.select("message_id", "factory", "shot_time", *sensors).distinct()
    )
    return mask_tails(readings, _FACTORY_KEY, sensors)


def export_cleansed_series(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export five sensors as one chronological CSV series per factory, and return the data read back from CSV.

    For each sensor, tail outliers are masked, values are min-max scaled to [0, 1], and nulls are imputed with the mean.
    """
    warehouse = Warehouse.of(spark, warehouse)
    masked = _read_masked_readings(spark, source, warehouse, SERIES_SENSORS)
    scaled = scale(
        masked,
        fit_minmax(masked, _FACTORY_KEY, SERIES_SENSORS),
        _FACTORY_KEY,
        SERIES_SENSORS,
    )
    series = mean_by_time(
        impute_nulls(scaled, _FACTORY_KEY, SERIES_SENSORS),
        _FACTORY_KEY,
        "shot_time",
        SERIES_SENSORS,
    )
    path = warehouse.path(f"exports/cleansed_series/{run_date(as_of)}")
    write_series_csv(series, path, "factory", "shot_time")
    return read_series_csv(spark, path, series.schema, "factory")


def _build_scaled_series(
    spark: SparkSession,
    source: SourceLike,
    warehouse: Warehouse,
    day: date,
    sensor: str,
) -> DataFrame:
    """Build one sensor's cleansed series per factory, with row positions, an index and `value` scaled to [-1, 1]."""
    imputed = impute_nulls(
        _read_masked_readings(spark, source, warehouse, [sensor]),
        _FACTORY_KEY,
        [sensor],
    )
    series = number_rows(
        mean_by_time(imputed, _FACTORY_KEY, "shot_time", [sensor]),
        _FACTORY_KEY,
        ["shot_time"],
    )
    short_series = series.filter(f"position = 0 AND group_size <= {WINDOW_SIZE}")
    warehouse.report(
        day, short_series=short_series.selectExpr("factory", "group_size AS n_points")
    )

    indexed = regular_index(
        series.withColumn("seconds", F.unix_seconds("shot_time")),
        _FACTORY_KEY,
        "seconds",
    )
    scaled = scale(
        indexed, fit_minmax(series, _FACTORY_KEY, [sensor]), _FACTORY_KEY, [sensor]
    )
    return scaled.withColumn("value", 2 * F.col(sensor) - 1)


def _store_windows(
    series: DataFrame, warehouse: Warehouse, day: date, sensor: str
) -> DataFrame:
    points = series.withColumn("index", F.struct("series_index", "shot_time"))
    windows = rolling_windows(points, _FACTORY_KEY, "value", "index").selectExpr(
        "factory",
        "window_start",
        "start_index.series_index AS start_index",
        "start_index.shot_time AS start_time",
        "inputs AS readings",
    )
    return (
        warehouse.snapshots(f"snapshots/training_windows/{sensor}")
        .write(windows, day)
        .drop("run_date")
    )


def _train(
    windows: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    sensor: str,
    epochs: int,
    store_every: int,
) -> DataFrame:
    if min(epochs, store_every) < 1:
        raise ValueError("Training needs at least one epoch.")
    snapshots = warehouse.snapshots(f"snapshots/adversarial_losses/{sensor}")
    inputs = windows.selectExpr("factory", "window_start", "readings AS x")
    loss_history = []

    def log_losses(losses: DataFrame) -> DataFrame:
        loss_history[:] = [
            materialize(union_by_name([*loss_history, losses]).hint("rebalance"))
        ]
        return snapshots.write(loss_history[0], run_date(as_of))

    with closing(
        train_adversarial(inputs, ["window_start"], WINDOW_SIZE, epochs, store_every)
    ) as checkpoints:
        checkpoint = next(checkpoints)
        while checkpoint:
            models, losses = checkpoint
            sensor_models = models.withColumnsRenamed(
                {network: f"{sensor}_{network}" for network in NETWORK_NAMES}
            )
            writes = partial(warehouse.models().save, sensor_models, as_of), partial(
                log_losses, losses
            )
            # Continue training while the current checkpoint is being written.
            _, stored_losses, checkpoint = run_concurrently(
                warehouse.spark, [*writes, partial(next, checkpoints, None)]
            )
    return stored_losses.drop("run_date")


def _load_encoder_generator_pairs(
    source: SourceLike, warehouse: Warehouse, sensor: str
) -> DataFrame:
    """Load each factory's latest encoder and generator from the warehouse.

    For the default sensor, factories without warehouse models fall back to the models in the source.
    """
    model_aliases = {
        f"{sensor}_{network}": network for network in RECONSTRUCTED_WINDOW.models
    }
    warehouse_models = (
        warehouse.models().load(*model_aliases).withColumnsRenamed(model_aliases)
    )
    if sensor != SERIES_SENSORS[0] or not Source.of(source).has(
        warehouse.spark, "sequence_versions"
    ):
        return warehouse_models
    source_models = replace(warehouse.models(source), family="sequence").load(
        *RECONSTRUCTED_WINDOW.models
    )
    return warehouse_models.union(
        source_models.join(
            warehouse.models().pointers(*model_aliases), "factory", "left_anti"
        )
    )


def prepare_training_sequences(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    sensor: str = SERIES_SENSORS[0],
) -> DataFrame:
    """Build and store 100-step rolling windows of one sensor's cleansed series per factory, scaled to [-1, 1].

    The `short_series` report lists the factories with too few points for a window.
    """
    warehouse = Warehouse.of(spark, warehouse)
    day = run_date(as_of)
    return _store_windows(
        _build_scaled_series(spark, source, warehouse, day, sensor),
        warehouse,
        day,
        sensor,
    )


def train_sequence_gan(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    sensor: str = SERIES_SENSORS[0],
    epochs: int = ADVERSARIAL_EPOCHS,
    store_every: int = 1,
) -> DataFrame:
    """Train each factory's encoder, generator and two critics on its windows, and return the losses per epoch.

    Training stops for a factory when its reconstruction error converges (`settled`) or after `epochs` epochs. Every
    `store_every` epochs, the four networks are checkpointed as versions named `<sensor>_<network>` and the loss
    history is written as a snapshot, so a long run can be monitored and stopped early.
    """
    warehouse = Warehouse.of(spark, warehouse)
    windows = prepare_training_sequences(spark, source, warehouse, as_of, sensor)
    return _train(windows, warehouse, as_of, sensor, epochs, store_every)


def score_sequences(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    sensor: str = SERIES_SENSORS[0],
) -> DataFrame:
    """Score each point of a sensor's series by its GAN reconstruction error.

    Each window is encoded and reconstructed, and a point's `reconstruction` is the median over the windows containing
    it. `error_score` is the z-score of the absolute error within the factory. A model is trained first for any factory
    that has none. Both columns are null for series shorter than one window.
    """
    warehouse = Warehouse.of(spark, warehouse)
    series = _build_scaled_series(spark, source, warehouse, run_date(as_of), sensor)
    raw_windows = rolling_windows(
        series, _FACTORY_KEY, "value", "position", target_size=0
    )
    windows = materialize(
        raw_windows.selectExpr("factory", "window_start", "inputs AS readings")
    )
    models = _load_encoder_generator_pairs(source, warehouse, sensor)
    windows_without_model = materialize(
        windows.join(models.select("factory"), "factory", "left_anti")
    )
    if not windows_without_model.isEmpty():
        _train(
            windows_without_model,
            warehouse,
            as_of,
            sensor,
            ADVERSARIAL_EPOCHS,
            store_every=ADVERSARIAL_EPOCHS,
        )
        models = _load_encoder_generator_pairs(source, warehouse, sensor)

    reconstructed = apply_models(
        windows,
        ["window_start"],
        models,
        replace(RECONSTRUCTED_WINDOW, vector="readings"),
    )
    unrolled = unroll_windows(
        reconstructed, _FACTORY_KEY, "regenerated", trim_start=False
    )
    with_predictions = series.join(unrolled, ["factory", "position"], "left")
    errors = materialize(
        with_predictions.selectExpr(
            "factory",
            "shot_time",
            "value",
            "prediction AS reconstruction",
            "abs(value - prediction) AS error_score",
        )
    )
    return scale(
        errors,
        fit_standard(errors, _FACTORY_KEY, ["error_score"]),
        _FACTORY_KEY,
        ["error_score"],
    )
