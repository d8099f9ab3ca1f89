"""Exact-size train/test splits and cross-validation folds.

Sampling depends only on the seed and row IDs, never on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.vectors import DEFAULT_SEED, seeded_row_hash
from presswatch.operators.joins import attach
from presswatch.operators.ordering import number_rows

N_FOLDS = 5
MAX_TRAINING_ROWS = 50_000

_NUMBERING_COLUMNS = ("position", "group_size", "segment")


def _number_rows_randomly(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], seed: int
) -> DataFrame:
    hashed_df = df.withColumn("_ticket", seeded_row_hash([*keys, *id_cols], seed))
    return number_rows(hashed_df, keys, ["_ticket", *id_cols]).drop("_ticket")


def split_holdout(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    test_percent: int = 20,
    round_up: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `subset` column: `test` for a random `test_percent` of each group and `train` for the rest.

    The test size is rounded up if `round_up` is set, otherwise to the nearest row. To stratify, include the label
    column in `keys`.
    """
    n_test = f"(group_size * {test_percent} + {99 if round_up else 50}) div 100"
    subset = F.expr(f"if(position < {n_test}, 'test', 'train')")
    return (
        _number_rows_randomly(df, keys, id_cols, seed)
        .withColumn("subset", subset)
        .drop(*_NUMBERING_COLUMNS)
    )


def split_normal_only(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    label_col: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
    validation_percent: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `subset`, `n_train` and `held_out` for an anomaly detector trained only on normal rows.

    From a group's n rows of class 0, sample `max_training_rows` as `train`, or four fifths if n is below that limit.
    All other rows are `test`. `held_out` flags the training rows reserved for validation.
    """
    n_normal = f"count_if({label_col} = 0)"
    n_train = F.expr(
        f"if({n_normal} >= {max_training_rows}, {max_training_rows}L, 4 * ({n_normal} div 5)) AS n_train"
    )
    numbered_df = _number_rows_randomly(df, [*keys, label_col], id_cols, seed)
    split_exprs = {
        "subset": F.expr(
            f"if({label_col} = 0 AND position < n_train, 'train', 'test')"
        ),
        "held_out": F.expr(
            f"{label_col} = 0 AND position < (n_train * {validation_percent} + 99) div 100"
        ),
    }
    return (
        attach(numbered_df, numbered_df.groupBy(*keys).agg(n_train), keys)
        .withColumns(split_exprs)
        .drop(*_NUMBERING_COLUMNS)
    )


def assign_folds(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a `fold` column, assigned round-robin within each group in `id_cols` order."""
    fold = (F.col("position") % n_folds).cast("int")
    return (
        number_rows(df, keys, id_cols)
        .withColumn("fold", fold)
        .drop(*_NUMBERING_COLUMNS)
    )
