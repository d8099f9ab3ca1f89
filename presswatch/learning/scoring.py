"""Score each factory's shots with its stored anomaly detectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presswatch.functions.arrow import extend_schema, column_to_numpy, with_columns
from presswatch.learning.networks import Network
from presswatch.operators.shards import Shards
from presswatch.session import limit

# A reconstruction loss strictly above this is anomalous.
LOSS_THRESHOLD = 0.1
# Weight of the input MAE in the distillation loss; the teacher MAE is weighted by 1 - INPUT_LOSS_WEIGHT.
INPUT_LOSS_WEIGHT = 0.1

_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Scorer:
    """A scoring spec: `compute(x, *networks)` returns the `outputs` columns for the array column `vector`."""

    models: tuple[str, ...]
    outputs: str
    compute: Callable[..., tuple[np.ndarray, ...]]
    vector: str = "x"


def _score_one_class(x: np.ndarray, one_class: Network) -> tuple[np.ndarray, ...]:
    return (one_class(x)[:, 0],)


def _score_autoencoder(
    x: np.ndarray, scaler: Network, autoencoder: Network
) -> tuple[np.ndarray, ...]:
    scaled = scaler(x)
    output = autoencoder(scaled)
    errors = np.abs(output - scaled)
    return errors, errors.mean(axis=1), scaled.mean(axis=1), output.mean(axis=1)


def _score_distilled(
    x: np.ndarray, student: Network, teacher: Network
) -> tuple[np.ndarray, ...]:
    output = student(x)
    input_mae, teacher_mae = (
        np.abs(output - target).mean(axis=1) for target in (x, teacher(x))
    )
    return (INPUT_LOSS_WEIGHT * input_mae + (1 - INPUT_LOSS_WEIGHT) * teacher_mae,)


def _predict_teacher(x: np.ndarray, teacher: Network) -> tuple[np.ndarray, ...]:
    return (teacher(x),)


def _reconstruct_window(
    x: np.ndarray, encoder: Network, generator: Network
) -> tuple[np.ndarray, ...]:
    return (generator(encoder(x)).reshape(x.shape),)


ONE_CLASS = Scorer(("one_class",), "decision double", _score_one_class)
AUTOENCODER = Scorer(
    ("scaler", "autoencoder"),
    "errors array<double>, loss_mae double, test_mean double, pred_mean double",
    _score_autoencoder,
)
DISTILLED = Scorer(("student", "teacher"), "loss_mae double", _score_distilled)
RECONSTRUCTED_WINDOW = Scorer(
    ("encoder", "generator"), "regenerated array<double>", _reconstruct_window
)
TEACHER_OUTPUT = Scorer(("teacher",), "guide array<double>", _predict_teacher)


def is_one_class_outlier() -> Column:
    """Return the anomaly flag for the one-class detector."""
    return F.col("decision") < 0


def exceeds_loss_threshold() -> Column:
    """Return the anomaly flag for the reconstruction-based detectors."""
    return F.col("loss_mae") > LOSS_THRESHOLD


def apply_models(
    df: DataFrame,
    id_columns: Sequence[str],
    models: DataFrame,
    *scorers: Scorer,
    keep_vectors: bool = False,
    keys: Sequence[str] = ("factory",),
) -> DataFrame:
    """Append the scorers' outputs to the rows whose `keys` appear in `models`, which has a column of layers per model.

    A scorer's outputs are null if any of its models is null. `df` is scanned twice, once for its keys only.
    """
    drop_columns = set() if keep_vectors else {scorer.vector for scorer in scorers}
    passthrough_columns = [
        column for column in df.columns if column not in drop_columns
    ]
    output_schemas = [
        to_arrow_schema(StructType.fromDDL(scorer.outputs)) for scorer in scorers
    ]

    def score_shard(shard: pa.Table, model_row: pa.Table) -> pa.Table:
        scored = shard.select(passthrough_columns)
        for scorer, output_schema in zip(scorers, output_schemas):
            if all(model_row[name][0].is_valid for name in scorer.models):
                x, networks = column_to_numpy(shard, scorer.vector), [
                    Network.from_layers(model_row[n][0]) for n in scorer.models
                ]
                batches = (
                    x[start : start + _SCORING_BATCH_SIZE]
                    for start in range(0, len(x), _SCORING_BATCH_SIZE)
                )
                columns = map(
                    np.concatenate,
                    zip(*(scorer.compute(batch, *networks) for batch in batches)),
                )
            else:
                columns = (
                    pa.nulls(shard.num_rows, data_type)
                    for data_type in output_schema.types
                )
            scored = with_columns(scored, **dict(zip(output_schema.names, columns)))
        return scored

    shards = Shards(df, keys, id_columns, limit(df.sparkSession, "scoringShardRows"))
    schema = extend_schema(
        df.select(passthrough_columns), ", ".join(scorer.outputs for scorer in scorers)
    )
    return shards.apply(models, score_shard, schema)
