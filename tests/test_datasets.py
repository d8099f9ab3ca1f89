"""Test dataset splits, PCA, data augmentation and approximate statistics."""

import numpy as np
import pandas as pd
import pytest

from presswatch.operators.splits import split_holdout, split_normal_only
from presswatch.plans import datasets, features, quality
from presswatch.plans.classification_sql import EXAMPLES
from presswatch.plans.inputs_sql import SHOTS
from presswatch.schemas import OUTLIER_FILTER_SENSORS, SENSORS
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def runs(scenario):
    return scenario.run_all(
        features.approx_quantile_fence,
        quality.approx_sensor_statistics,
        datasets.augment_anomalies,
        datasets.principal_components,
        datasets.normal_only_split,
        datasets.holdout_and_fold_splits,
    )


def test_normal_only_split_sizes(runs):
    for _, group in runs[datasets.normal_only_split].rows.groupby("factory"):
        train_rows = group.query("subset == 'train'")
        assert (
            set(group.n_train)
            == {len(train_rows)}
            == {4 * ((group.shot_class == 0).sum() // 5)}
        )
        assert not train_rows.shot_class.any()


def test_holdout_sizes_and_folds(scenario, runs):
    rows = runs[datasets.holdout_and_fold_splits].rows
    for _, group in rows.groupby("factory"):
        assert (group.plain_subset == "test").sum() == -(-len(group) // 5)
    for _, group in rows.groupby(["factory", "shot_class"]):
        assert (group.stratified_subset == "test").sum() == (3 * len(group) + 5) // 10
    assert (
        abs((rows.plain_subset == "test").corr(rows.stratified_subset == "test")) < 0.1
    )
    assert_same_rows(
        rows[["label_id", "fold"]], scenario.sql(EXAMPLES)[["label_id", "fold"]]
    )


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(4000).selectExpr("id", "'f' AS factory", "0 AS label")
    baseline, repartitioned = (
        split_holdout(input_df, ["factory"], ["id"]).toPandas()
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(baseline, repartitioned)
    assert (
        (baseline.subset == "test")
        .groupby(baseline.id // 1000)
        .mean()
        .between(0.15, 0.25)
        .all()
    )
    assert (
        split_normal_only(df, ["factory"], ["id"], "label", max_training_rows=50)
        .where("subset = 'train'")
        .count()
        == 50
    )


def test_principal_components(scenario, runs):
    run = runs[datasets.principal_components]
    expected = []
    projections = (
        run.stored("snapshots/shot_components")
        .set_index("label_id")
        .filter(like="component")
    )
    for (factory, label), group in scenario.sql("FROM labelled_shots").groupby(
        ["factory", "shot_class"]
    ):
        if len(group) >= 4:
            variances = np.linalg.eigvalsh(group[list(OUTLIER_FILTER_SENSORS)].cov())[
                ::-1
            ]
            variance_ratios = variances / variances.sum()
            for i in range(3):
                expected.append(
                    (
                        factory,
                        label,
                        i + 1,
                        len(group),
                        variances[i],
                        variance_ratios[i],
                        variance_ratios.cumsum()[i],
                    )
                )
            np.testing.assert_allclose(
                projections.loc[group.label_id].cov(), np.diag(variances[:3]), atol=1e-6
            )
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


def test_synthetic_anomalies_approximate_real_distribution(scenario, runs):
    rows = runs[datasets.augment_anomalies].rows
    labelled = scenario.sql("FROM labelled_shots")
    sensors = list(OUTLIER_FILTER_SENSORS)
    normal = labelled.query("shot_class == 0").rename(columns={"label_id": "row_no"})
    assert_same_rows(rows.query("shot_class == 0"), normal[rows.columns])
    for factory, group in labelled.groupby("factory"):
        synthetic = rows[(rows.factory == factory) & (rows.shot_class == 1)]
        assert sorted(synthetic.row_no) == list(range(1, len(group) + 1))
        real = group.query("shot_class == 1")[sensors]
        synthetic = synthetic[sensors]
        assert synthetic.merge(real).empty
        if len(group) >= 400:
            assert ((synthetic.mean() - real.mean()).abs() < 0.25 * real.std()).all()
            assert (synthetic.std() / real.std()).between(0.8, 1.2).all()
            assert (synthetic.corr() - real.corr()).abs().max().max() < 0.25


def within_rank_error(value, sorted_values, quantile, relative_error):
    ranks = (
        np.floor((quantile - relative_error) * len(sorted_values)),
        np.ceil((quantile + relative_error) * len(sorted_values)) + 1,
    )
    low, high = sorted_values[np.clip(ranks, 1, len(sorted_values)).astype(int) - 1]
    return low <= value <= high


def test_approx_statistics_are_within_error_bounds(scenario, runs):
    shots_by_factory = dict(list(scenario.sql(SHOTS).groupby("factory")))
    rows = runs[quality.approx_sensor_statistics].rows
    assert len(rows) == sum(
        group[list(SENSORS)].notna().any().sum() for group in shots_by_factory.values()
    )
    for row in rows.itertuples():
        sorted_values = np.sort(shots_by_factory[row.factory][row.sensor].dropna())
        assert (row.n_values, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert row.mean_value == pytest.approx(sorted_values.mean())
        assert row.n_distinct == pytest.approx(len(set(sorted_values)), rel=0.05, abs=2)
        for value, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert within_rank_error(value, sorted_values, quantile, 0.005)


def test_approx_fence_row_counts_are_consistent_with_quantiles(scenario, runs):
    run = runs[features.approx_quantile_fence]
    inlier_ids = []
    for factory, inliers in scenario.sql(SHOTS).groupby("factory"):
        steps = run.rows[run.rows.factory == factory].sort_values("step")
        assert tuple(steps.sensor) == OUTLIER_FILTER_SENSORS
        for step in steps.itertuples():
            sorted_values = np.sort(inliers[step.sensor].dropna())
            margin = 1.5 * (step.q_high - step.q_low) + 1e-9
            for value, quantile in ((step.q_low, 0.025), (step.q_high, 0.975)):
                assert (
                    within_rank_error(value, sorted_values, quantile, 0.001)
                    if len(sorted_values)
                    else np.isnan(value)
                )
            assert step.rows_in == len(inliers)
            inliers = inliers[
                inliers[step.sensor].between(step.q_low - margin, step.q_high + margin)
            ]
            assert step.rows_kept == len(inliers)
        inlier_ids += inliers.row_id.tolist()
    assert sorted(run.stored("snapshots/fenced_shots").row_id) == sorted(inlier_ids)
