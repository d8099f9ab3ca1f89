"""Test that sharding a factory's data across tasks produces the same model as single-task training."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from presswatch.learning import adversarial
from presswatch.session import LIMIT_PREFIX, configure_session
from presswatch.sources.scratch import materialize

X = np.random.default_rng(0).random((2200, 9)) ** 6
ROWS = pd.DataFrame(
    {
        "id": range(len(X)),
        "factory": ["large"] * 2100 + ["small"] * 100,
        "x": X.tolist(),
    }
)


def train_unsharded_and_sharded(spark, train_fn):
    """Return the training results with the large factory in one shard and in three shards."""

    def train_with_shard_limit(max_shard_rows):
        session = configure_session(spark.newSession())
        session.conf.set(f"{LIMIT_PREFIX}trainingShardRows", max_shard_rows)
        session.conf.set("spark.sql.shuffle.partitions", 2)
        return train_fn(
            materialize(
                session.createDataFrame(ROWS)
                .selectExpr("*", "id % 10 = 0 AS held_out")
                .coalesce(1)
            )
        )

    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(train_with_shard_limit, (10_000, 700)))


def test_sharded_adversarial_losses_match_unsharded(spark, monkeypatch):
    monkeypatch.setattr(adversarial, "BATCHES_PER_EPOCH", 5)

    def train(df):
        *_, (_, losses_df) = adversarial.train_adversarial(df, ["id"], 9, max_epochs=2)
        return losses_df.orderBy("factory").toPandas()

    unsharded_losses, sharded_losses = train_unsharded_and_sharded(spark, train)
    assert unsharded_losses.n_windows.tolist() == [2100, 100]
    pd.testing.assert_frame_equal(sharded_losses, unsharded_losses, rtol=1e-4)
