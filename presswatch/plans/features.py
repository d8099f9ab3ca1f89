"""Feature preprocessing over the full shot history, fitted per factory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.times import DEFAULT_AS_OF, days_before, run_date
from presswatch.operators import scaling
from presswatch.operators.outliers import QuantileOutlierFilter, mask_tails
from presswatch.operators.reshaping import union_by_name
from presswatch.plans.inputs import read_logged_shots
from presswatch.schemas import (
    BARRELS,
    DETECTOR_SENSORS,
    OUTLIER_FILTER_SENSORS,
    SENSORS,
)
from presswatch.sources.tables import SourceLike
from presswatch.sources.warehouse import Warehouse, WarehouseLike

_FACTORY_KEY = ["factory"]


def _filter_historical_outliers(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike,
    as_of: datetime,
    rank_error: float | None,
) -> DataFrame:
    outlier_filter = QuantileOutlierFilter(
        read_logged_shots(spark, source),
        _FACTORY_KEY,
        OUTLIER_FILTER_SENSORS,
        rank_error=rank_error,
    )
    Warehouse.of(spark, warehouse).snapshots("snapshots/fenced_shots").write(
        outlier_filter.survivors(), run_date(as_of)
    )
    return outlier_filter.steps("sensor")


def filter_quantile_outliers(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Drop extreme outliers one sensor at a time, store the remaining rows, and return each step's bounds and counts."""
    steps = _filter_historical_outliers(
        spark, source, warehouse, as_of, rank_error=None
    )
    return steps.select(
        "factory",
        "step",
        "sensor",
        "lower_bound",
        "upper_bound",
        "rows_in",
        "rows_kept",
    )


def approx_quantile_fence(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Filter outliers using approximate quantiles (0.001 rank error), with one scan per step at any data size."""
    steps = _filter_historical_outliers(
        spark, source, warehouse, as_of, rank_error=0.001
    )
    return steps.select(
        "factory", "step", "sensor", "q_low", "q_high", "rows_in", "rows_kept"
    )


def mask_sensor_tails(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Set each sensor's lowest and highest 5% of values to null and min-max scale the rest, keeping every shot."""
    masked = mask_tails(
        read_logged_shots(spark, source).select("row_id", "factory", *SENSORS),
        _FACTORY_KEY,
        SENSORS,
    )
    return scaling.scale(
        masked, scaling.fit_minmax(masked, _FACTORY_KEY, SENSORS), _FACTORY_KEY, SENSORS
    )


def impute_barrel_temperatures(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return every shot's barrel temperatures with nulls imputed by each of three strategies, for comparison."""
    shots = read_logged_shots(spark, source).select("row_id", "factory", *BARRELS)
    return union_by_name(
        scaling.impute_nulls(shots, _FACTORY_KEY, BARRELS, strategy).select(
            "row_id", F.lit(strategy).alias("strategy"), "n_filled", *BARRELS
        )
        for strategy in scaling.FILL_STRATEGIES
    )


def standardize_sensors(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Convert the outlier filter sensors to z-scores and store the scaler. `scaling.unscale` inverts the transform."""
    shots = read_logged_shots(spark, source).select(
        "row_id", "factory", *OUTLIER_FILTER_SENSORS
    )
    snapshots = Warehouse.of(spark, warehouse).snapshots("snapshots/standard_scalers")
    scaler = snapshots.write(
        scaling.fit_standard(shots, _FACTORY_KEY, OUTLIER_FILTER_SENSORS),
        run_date(as_of),
    )
    return scaling.scale(shots, scaler, _FACTORY_KEY, OUTLIER_FILTER_SENSORS)


def minmax_scale_recent(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 4,
) -> DataFrame:
    """Fit a min-max scaler on all but the last `days` days, save it, and apply the saved model to those days."""
    shots = read_logged_shots(spark, source)
    is_recent = F.col("shot_time") > days_before(as_of, days)
    # The model name differs from `scaler`, which must stay paired with the autoencoder that was trained on it.
    model_name = "history_scaler"
    store = Warehouse.of(spark, warehouse).models()
    scaler = scaling.fit_minmax(
        shots.filter(~is_recent), _FACTORY_KEY, DETECTOR_SENSORS
    )
    store.save(
        scaler.select("factory", scaling.scaler_layers().alias(model_name)), as_of
    )
    recent_shots = shots.filter(is_recent).select(
        "row_id", "factory", *DETECTOR_SENSORS
    )
    return scaling.scale_by_layer(
        recent_shots, store.load(model_name), model_name, _FACTORY_KEY, DETECTOR_SENSORS
    )


def log_transform_skewed_sensors(
    spark: SparkSession, source: SourceLike, threshold: float = 2.0
) -> DataFrame:
    """Log-transform the outlier filter sensors that are strongly right-skewed within a factory."""
    transformed = scaling.log_transform_skewed(
        read_logged_shots(spark, source),
        _FACTORY_KEY,
        OUTLIER_FILTER_SENSORS,
        threshold,
    )
    return transformed.select("row_id", "factory", "n_logged", *OUTLIER_FILTER_SENSORS)
