"""Test operators on small synthetic datasets, most with one hot key forced to span several tasks."""

from datetime import timedelta
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from presswatch.functions.aggregates import adjusted_skewness, round_half_even
from presswatch.operators import scaling
from presswatch.operators.covariance_scores import covariance_scores, normalise_scores
from presswatch.operators.joins import as_of_join
from presswatch.operators.ordering import (
    explode_range,
    number_rows,
    find_consecutive_runs,
)
from presswatch.operators.outliers import QuantileOutlierFilter
from presswatch.operators.quantiles import group_quantiles
from presswatch.operators.series import (
    find_idle_periods,
    find_active_intervals,
    resample,
)
from presswatch.operators.windows import rolling_windows, unroll_windows
from tests import brute_force

KEY = ["key"]


def make_series(spark, values):
    """Build a single series with a null group key and `id` as its ordering column."""
    rows = [
        (None, i, None if value is None else float(value))
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "key string, id bigint, v double")


def column(df, name, order_by="id"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def test_number_rows_splits_hot_key_into_balanced_segments(tight):
    df = tight.range(4000).selectExpr(
        "if(id % 10 = 0, 'rare', NULL) AS key", "id", "0 AS time"
    )
    numbered = number_rows(df, KEY, ["time", "id"]).toPandas().sort_values("id")
    assert (numbered.position == numbered.groupby("key", dropna=False).cumcount()).all()
    assert set(numbered.group_size) == {400, 3600}
    assert numbered.segment.value_counts().max() < 1000


def test_consecutive_runs_span_segments(tight):
    rng = np.random.default_rng(0)
    flags = np.concatenate(
        [
            np.full(length, i % 2)
            for i, length in enumerate([*rng.integers(1, 9, 101), 900, 1, 300])
        ]
    )
    lengths = [(flag, len(list(group))) for flag, group in groupby(flags)]
    expected = [
        (end - n, n)
        for (flag, n), end in zip(lengths, accumulate(n for _, n in lengths))
        if flag
    ]
    runs_df = find_consecutive_runs(
        number_rows(make_series(tight, flags), KEY, ["id"]), KEY, F.col("v") == 1
    )
    assert sorted(runs_df.select("first", "length").collect()) == expected


def test_explode_range_is_zero_based(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 10)], "key string, n bigint")
    assert column(explode_range(df, KEY, "n", "id", chunk=3), "id", [*KEY, "id"]) == [
        0,
        *range(10),
    ]


def test_quantiles_of_large_groups_are_exact(tight):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tails": np.append(rng.normal(0, 1e-6, 3000), [1e12, -1e3]),
        "two halves": np.append(rng.random(1000), 1e6 + rng.random(1000)),
        "mostly equal": np.append(np.full(5000, 0.3), rng.random(900)),
        "small": np.array([1.0, 2, 4]),
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "v": np.append(v, np.nan), "none": np.nan})
        for key, v in groups.items()
    )
    probs = [0.0, 0.025, 0.5, 0.9, 1.0]
    for row in group_quantiles(
        tight.createDataFrame(pdf).replace(np.nan, None), KEY, ["v", "none"], probs
    ).collect():
        np.testing.assert_allclose(
            row.v_quantiles, np.quantile(groups[row.key], probs), rtol=1e-12
        )
        assert row.none_quantiles is None


def test_outlier_filter_bounds(spark):
    df = make_series(spark, [1, 2, 3, 4, 100, None])
    assert column(QuantileOutlierFilter(df, KEY, ["v"]).survivors(), "v") == [
        1,
        2,
        3,
        4,
        100,
    ]
    step = (
        QuantileOutlierFilter(df, KEY, ["v"], shares=(0.25, 0.75)).steps("name").first()
    )
    assert (step.lower_bound, step.upper_bound, step.rows_in, step.rows_kept) == (
        -1,
        7,
        6,
        4,
    )


def test_as_of_join_takes_all_columns_from_latest_row_within_tolerance(spark):
    shots = make_series(spark, [99, 100, 899, 1799, 1800, None, 899]).withColumn(
        "time", F.timestamp_seconds("v")
    )
    readings = spark.createDataFrame(
        [(None, 100, 1), (None, 899, None)], "key string, second int, level int"
    )
    readings = readings.withColumn("at", F.timestamp_seconds("second"))
    joined = as_of_join(shots, readings, KEY, "time", "at", timedelta(minutes=15))
    assert column(joined, "second") == [None, 100, 899, 899, None, None, 899]
    assert column(joined, "level") == [None, 1, None, None, None, None, None]


def test_resample_starts_at_first_timestamp_and_includes_empty_buckets(spark):
    df = spark.createDataFrame(
        [("a", 3, 1.0), ("a", 4, 3.0), ("a", 14, 5.0)], "key string, t bigint, v double"
    )
    buckets = resample(df, KEY, "t", "v", 5, ["mean", "sum"]).drop("key")
    assert sorted(buckets.collect()) == [
        (3, 2, 2, 4),
        (8, 0, None, None),
        (13, 1, 5, 5),
    ]


@pytest.mark.parametrize("skip_missing", [False, True])
def test_rolling_windows_match_sequential_reference(tight, skip_missing):
    values = [None if i in (40, 127, 300, 301) else i for i in range(600)]
    expected, start = [], 0
    while len(window := values[start : start + 12]) == 12:
        if skip_missing and None in window:
            start += window.index(None) + 1
        else:
            expected.append((start, start, start + 10, window[:10], window[10:]))
            start += 3
    numbered = number_rows(make_series(tight, values), KEY, ["id"])
    windows = rolling_windows(
        numbered, KEY, "v", "id", 10, target_size=2, step=3, skip_missing=skip_missing
    )
    assert sorted(windows.drop("key").collect()) == expected


def test_unroll_windows_takes_median_per_position(spark):
    rows = [("a", start, [3.0 * start + j for j in (1, 2, 3)]) for start in range(3)]
    windows = spark.createDataFrame(
        rows, "key string, window_start bigint, p array<double>"
    )
    assert sorted(unroll_windows(windows, KEY, "p", 3).drop("key").collect()) == [
        (2, 3, 5),
        (3, 2, 7),
        (4, 1, 9),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([5, 5, 5, 0, 0, 5, 5, 5, 0, 0, 5, 5, 5], [(0, 3), (5, 8), (10, 12)]),
        ([5, 0, None, 0, 5, 0, 0], [(0, 5)]),
    ],
)
def test_active_intervals_lie_between_idle_periods(spark, values, expected):
    numbered = number_rows(make_series(spark, values), KEY, ["id"])
    intervals = find_active_intervals(
        numbered, find_idle_periods(numbered, KEY, "v", 0.25, 2), KEY, "id"
    )
    assert sorted(intervals.select("start_pos", "end_pos").collect()) == expected


def test_scalers_are_invertible_do_not_clip_and_map_constants_to_zero(spark):
    df = make_series(spark, [0, 10, None, 15]).withColumn("stuck", F.lit(0.1))
    columns = ["v", "stuck"]
    minmax_scaled = scaling.scale(
        df, scaling.fit_minmax(df.where("id < 3"), KEY, columns), KEY, columns
    )
    assert column(minmax_scaled, "v") == [0, 1, None, 1.5]
    scaler = scaling.fit_standard(df, KEY, columns)
    standard_scaled = scaling.scale(df, scaler, KEY, columns)
    assert column(standard_scaled, "stuck") == [0] * 4
    assert column(
        scaling.unscale(standard_scaled, scaler, KEY, columns), "v"
    ) == pytest.approx([0, 10, None, 15])


def test_skewness_and_rounding(spark):
    row = (
        make_series(spark, [1, 2, 3, 4, 100])
        .agg(adjusted_skewness("v"), adjusted_skewness("v + 1e9"))
        .first()
    )
    assert list(row) == pytest.approx([2.232396] * 2)
    rounded = make_series(spark, [200.5, 200.50000001, 201.5, 200.51]).withColumn(
        "v", round_half_even(F.col("v"))
    )
    assert column(rounded, "v") == [200, 200, 202, 201]


def test_covariance_scores_for_hot_tiny_and_constant_groups(tight):
    rng = np.random.default_rng(0)
    groups = {
        "hot": np.vstack([rng.standard_t(2, (900, 3)), np.ones((400, 3))]),
        "one": rng.random((1, 3)),
        "two": rng.random((2, 3)),
        "constant": np.full((5, 3), 0.1),
    }
    rows = [
        (key, i, errors)
        for key, group in groups.items()
        for i, errors in enumerate(group.tolist())
    ]
    scored = covariance_scores(
        tight.createDataFrame(rows, "key string, id int, e array<double>"),
        KEY,
        ["id"],
        "e",
        3,
    )
    scored = (
        normalise_scores(scored, KEY, "covariance_score").toPandas().sort_values("id")
    )
    for key, group in groups.items():
        np.testing.assert_allclose(
            scored[scored.key == key].covariance_score,
            brute_force.covariance_scores(group),
        )
    assert not scored[scored.key != "hot"][["score_standard", "score_minmax"]].any(
        axis=None
    )
