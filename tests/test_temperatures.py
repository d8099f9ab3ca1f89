"""Test barrel temperature forecasts and the published temperature outlook."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from presswatch.plans.temperatures import (
    forecast_barrel_temperatures,
    temperature_outlook,
)
from presswatch.plans.temperatures_sql import BARREL_READINGS, FORECAST_SLOTS
from presswatch.schemas import BARRELS
from tests.compare import assert_same_rows
from tests.scenarios import Scenario, append_source_file


@pytest.fixture(scope="module")
def runs(scenario):
    return scenario.run_all(forecast_barrel_temperatures, temperature_outlook)


def test_trend_fit_is_no_worse_than_linear_baseline_and_forecasts_are_plausible(
    scenario, runs
):
    rows = runs[forecast_barrel_temperatures].rows
    measured = scenario.sql(
        "SELECT factory, machine_name, barrel, record_time AS point_time, temperature AS measured "
        f"FROM {BARREL_READINGS} "
        "WHERE record_date = '2024-07-15' QUALIFY count(*) OVER (PARTITION BY factory, machine_name, barrel) > 1"
    )
    assert_same_rows(rows[~rows.is_forecast][measured.columns], measured)

    plausible_fractions = []
    for _, series in rows.sort_values("point_time").groupby(
        ["factory", "machine_name", "barrel"], dropna=False
    ):
        history = series[~series.is_forecast]
        forecast = series[series.is_forecast]
        minutes = (series.point_time - history.point_time.max()).dt.total_seconds() / 60
        assert minutes[forecast.index].tolist() == list(range(1, 1441))
        baseline = np.polyval(
            np.polyfit(minutes[history.index], history.measured, 1),
            minutes[history.index],
        )
        assert ((history.predicted - history.measured) ** 2).mean() <= (
            (baseline - history.measured) ** 2
        ).mean() + 1e-9
        plausible_fractions.append(
            ((forecast.predicted - history.measured.median()).abs() <= 15).mean()
        )
    assert np.mean(plausible_fractions) >= 0.9


def test_outlook_keeps_first_point_per_slot(scenario, runs):
    slots = runs[temperature_outlook].rows
    assert slots[slots.is_forecast][list(BARRELS)].notna().any(axis=None)
    slots.loc[slots.is_forecast, list(BARRELS)] = np.nan
    assert_same_rows(slots, scenario.sql(FORECAST_SLOTS))


def make_records(start, count):
    """Yield records where barrel 1 is constant, barrel 2 rises one degree per hour, and barrel 3 has a single value."""
    for i in range(count):
        values = {
            BARRELS[0]: 200.1,
            BARRELS[1]: 180 + i / 6,
            BARRELS[2]: None if i else 5,
        }
        yield {
            "record_id": int(start.timestamp()) + i,
            "factory": "f",
            "record_key": str(start + timedelta(minutes=10 * i)),
            "entries": [
                {"field_name": name, "field_value": str(value)}
                for name, value in values.items()
            ],
        }


def test_outlook_extrapolates_constant_and_linear_trends_and_preserves_existing_slots(
    spark, tmp_path
):
    scenario = Scenario(
        spark,
        append_source_file(
            tmp_path, "temperature_records", make_records(datetime(2024, 7, 15), 13)
        ),
    )
    first_run = scenario.run(temperature_outlook)
    last_slot = first_run.rows.set_index("slot_key").loc["2024-07-16_02:00:00_tommo"]
    assert last_slot[BARRELS[0]] == 200.1
    assert last_slot[BARRELS[1]] == pytest.approx(206)
    assert pd.isna(last_slot[BARRELS[2]])

    append_source_file(
        tmp_path, "temperature_records", make_records(datetime(2024, 7, 15, 23), 13)
    )
    next_day_rows = scenario.run(
        temperature_outlook, first_run.warehouse, day=date(2024, 7, 16)
    ).rows
    assert next_day_rows.slot_key.str.fullmatch(
        "2024-07-16.*today|2024-07-17.*tommo"
    ).all()
    rerun_rows = scenario.run(temperature_outlook, first_run.warehouse).rows
    assert len(rerun_rows) > len(first_run.rows)
    assert_same_rows(
        rerun_rows[rerun_rows.slot_key.isin(first_run.rows.slot_key)],
        first_run.rows,
        key=["slot_key"],
    )
