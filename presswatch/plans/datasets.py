"""Prepare training datasets from labelled shots: snapshots, splits, PCA and augmentation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.times import DEFAULT_AS_OF, run_date
from presswatch.functions.vectors import DEFAULT_SEED
from presswatch.operators.moments import PrincipalAxes
from presswatch.operators.profiles import class_balance
from presswatch.operators.reshaping import union_by_name
from presswatch.operators.splits import assign_folds, split_holdout, split_normal_only
from presswatch.schemas import OUTLIER_FILTER_SENSORS
from presswatch.sources.tables import SourceLike, read_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike

N_COMPONENTS = 3

_LABEL_COLUMNS = ("label_id", "factory", "shot_class")
_CLASS_KEY = ("factory", "shot_class")


def _fit_principal_axes(
    df: DataFrame, keys: list[str] | tuple[str, ...]
) -> PrincipalAxes:
    return PrincipalAxes(
        df.withColumn("x", F.array(*OUTLIER_FILTER_SENSORS)),
        keys,
        "x",
        len(OUTLIER_FILTER_SENSORS),
    )


def snapshot_class_balance(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Snapshot the labelled shots by run date, overwrite the latest date, and return each snapshot's class balance."""
    labelled = read_table(spark, source, "labelled_shots")
    snapshots = Warehouse.of(spark, warehouse).snapshots("snapshots/labelled_history")
    snapshots.write_dates(labelled)
    if latest_date := labelled.agg(F.max("run_date")).first()[0]:
        snapshots.write(labelled.filter(F.col("run_date") == latest_date), latest_date)
    return class_balance(
        snapshots.read(labelled.schema), ["factory", "run_date"], "shot_class"
    )


def normal_only_split(
    spark: SparkSession, source: SourceLike, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split each factory's labelled shots into a normal-only training set and a test set that includes all anomalies."""
    labels = read_table(spark, source, "labelled_shots").select(*_LABEL_COLUMNS)
    return split_normal_only(
        labels, ["factory"], ["label_id"], "shot_class", seed=seed
    ).select(*_LABEL_COLUMNS, "n_train", "subset")


def holdout_and_fold_splits(
    spark: SparkSession, source: SourceLike, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign labelled shots to an 80/20 holdout split, a stratified 70/30 split, and five stratified folds."""
    labels = read_table(spark, source, "labelled_shots").select(*_LABEL_COLUMNS)
    unstratified_split = split_holdout(
        labels, ["factory"], ["label_id"], 20, seed=seed
    ).withColumnRenamed("subset", "plain_subset")
    holdout_splits = split_holdout(
        unstratified_split, _CLASS_KEY, ["label_id"], 30, round_up=False, seed=seed
    )
    return assign_folds(
        holdout_splits.withColumnRenamed("subset", "stratified_subset"),
        _CLASS_KEY,
        ["label_id"],
    )


def principal_components(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit a three-component PCA per factory and class, store each shot's projection, and return the explained variance."""
    labelled = read_table(spark, source, "labelled_shots")
    pca = _fit_principal_axes(labelled, _CLASS_KEY)
    projected = pca.transform(
        labelled.withColumn("x", F.array(*OUTLIER_FILTER_SENSORS)), N_COMPONENTS
    )
    coordinates = projected.selectExpr(
        *_LABEL_COLUMNS,
        *(f"coordinates[{i}] AS component_{i + 1}" for i in range(N_COMPONENTS)),
    )
    Warehouse.of(spark, warehouse).snapshots("snapshots/shot_components").write(
        coordinates, run_date(as_of)
    )
    return pca.explained(N_COMPONENTS)


def augment_anomalies(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebalance each factory's classes by combining its normal shots with one synthetic anomaly per labelled shot.

    Synthetic anomalies are sampled from a multivariate normal with the real anomalies' means and covariances. The
    `augmented_*` reports give the new class balance and compare the explained variance of real and synthetic anomalies.
    """
    warehouse = Warehouse.of(spark, warehouse)
    day = run_date(as_of)
    labelled = read_table(spark, source, "labelled_shots")
    anomaly_pca = _fit_principal_axes(labelled.filter("shot_class = 1"), ["factory"])
    eligible_shots = anomaly_pca.lookup.attach(
        labelled, "left_semi", also=F.col("n_rows") >= 2
    )

    samples = anomaly_pca.sample(
        eligible_shots.groupBy("factory").agg(F.count("*").alias("n_draws")), seed
    )
    sensor_exprs = (
        f"x[{i}] AS {sensor}" for i, sensor in enumerate(OUTLIER_FILTER_SENSORS)
    )
    synthetic_anomalies = samples.selectExpr(
        "factory", "1 AS shot_class", "draw_no + 1 AS row_no", *sensor_exprs
    )
    normal_shots = eligible_shots.filter("shot_class = 0").selectExpr(
        *_CLASS_KEY, "label_id AS row_no", *OUTLIER_FILTER_SENSORS
    )
    augmented = warehouse.snapshots("snapshots/augmented_shots").write(
        normal_shots.unionByName(synthetic_anomalies), day
    )

    pca_by_origin = {
        "real": anomaly_pca,
        "synthetic": _fit_principal_axes(
            augmented.filter("shot_class = 1"), ["factory"]
        ),
    }
    explained_variance = union_by_name(
        pca.explained(N_COMPONENTS).withColumn("origin", F.lit(origin))
        for origin, pca in pca_by_origin.items()
    )
    balance = class_balance(augmented, ["factory"], "shot_class")
    warehouse.report(
        day, augmented_variance=explained_variance, augmented_balance=balance
    )
    return augmented.drop("run_date")
