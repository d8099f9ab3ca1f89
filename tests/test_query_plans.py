"""Test the physical plan properties that jobs need in order to scale."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from presswatch.functions.times import DEFAULT_AS_OF
from presswatch.operators.joins import Lookup, attach
from presswatch.operators.shards import Shards
from presswatch.plans import quality, vibration
from presswatch.plans.inputs import read_recent_shots
from presswatch.session import LIMIT_PREFIX, configure_session
from presswatch.sources.scratch import CHECKPOINT_SETTING, scratch_scope, materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_duplicate_shots_are_dropped_before_shuffle(plain, plan_of):
    plan = plan_of(
        read_recent_shots(plain.spark, plain.folder, DEFAULT_AS_OF, 4).select("row_id")
    )
    assert "row_number(), 1, Partial" in plan
    assert "additional_info_2" not in plan


@pytest.mark.parametrize(
    "job",
    [quality.correlated_fields, vibration.rolling_sequences, vibration.time_buckets],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    plain, plan_of, job
):
    plan = plan_of(job(plain.spark, plain.folder))
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_lookup_is_broadcast_only_below_threshold(spark, tight, plan_of):
    for session, expect_broadcast in ((spark, True), (tight, False)):
        df = session.range(100).withColumn("key", F.col("id") % 3)
        assert (
            "BroadcastHashJoin"
            in plan_of(attach(df, df.groupBy("key").count(), ["key"]))
        ) is expect_broadcast


def test_lookup_above_row_limit_is_not_broadcast_regardless_of_compressed_size(spark):
    session = configure_session(spark.newSession())
    session.conf.set(f"{LIMIT_PREFIX}maxBroadcastRows", 100)
    assert [Lookup(session.range(count), ["id"]).is_small for count in (100, 101)] == [
        True,
        False,
    ]


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan_of):
    session = configure_session(spark.newSession())
    session.conf.set(f"{LIMIT_PREFIX}maxBroadcastBytes", 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, NULL, id % 1000) AS key"
    )
    totals = (
        attach(df, df.groupBy("key").count(), ["key"], "left")
        .groupBy("key")
        .agg(F.expr("sum(id * count)"))
    )
    totals.collect()
    assert "skew=true" in plan_of(totals)


def test_cached_shards_are_not_reshuffled(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    shards = Shards(df, ["key"], ["id"], max_rows=10).divided()
    with shards.cached():
        result_df = shards.apply(
            df.select("key").distinct(),
            lambda shard, _: shard.select(["id", "key"]),
            df.schema,
        )
        assert "InMemoryTableScan" in plan_of(result_df)
        assert result_df.count() == 100


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert not scratch_file.exists()
