"""Test that adversarial training shards its windows once and reuses the shards across epochs."""

from contextlib import closing

from presswatch.learning.adversarial import train_adversarial
from tests.costs import SHUFFLE_PARTITIONS, count_tasks, many_partitions_session


def test_second_epoch_runs_few_tasks(spark):
    session = many_partitions_session(spark)
    windows_df = session.range(200).selectExpr(
        "id", "string(id % 2) AS factory", "array(sin(id), cos(id)) AS x"
    )
    with closing(train_adversarial(windows_df, ["id"], 2, max_epochs=2)) as epochs:
        next(epochs)
        assert 0 < count_tasks(session, lambda: next(epochs)) < SHUFFLE_PARTITIONS / 2
