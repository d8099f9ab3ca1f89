"""Test the command-line interface."""

from datetime import date, datetime, timezone

import pyarrow.parquet as pq

from presswatch.cli import build_parser, find_jobs
from tests.compare import query

NOW = datetime(2025, 1, 2, tzinfo=timezone.utc)


def test_options_are_typed_and_times_default_to_now():
    parser = build_parser(NOW)
    training_args = parser.parse_args(
        "train_teacher --source s --epochs 3 --learning-rate 1e-4".split()
    )
    assert (training_args.epochs, training_args.learning_rate, training_args.as_of) == (
        3,
        0.0001,
        NOW,
    )
    catch_up_args = parser.parse_args(
        "daily_ingest_catch_up --source s --first-day 2024-12-30".split()
    )
    assert (catch_up_args.first_day, catch_up_args.last_day) == (
        date(2024, 12, 30),
        NOW.date(),
    )


def test_help_lists_every_job():
    help_text = build_parser(NOW).format_help()
    assert all(name in help_text for name in find_jobs())
