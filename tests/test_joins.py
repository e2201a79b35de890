"""Tests for lookup joins against a table that is too large to broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from smearlab.operators import joins
from smearlab.plans import grading, grading_sql
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def shuffled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_lookup_join_matches_left_join_and_distributes_hot_key(spark):
    df = spark.range(3_000).selectExpr(
        "id AS run", "if(id % 2 = 0, 7, nullif(id % 100, 1)) AS item"
    )
    lookup_df = spark.range(50).selectExpr("id AS item", "concat('name ', id) AS name")
    joined_df = joins.lookup_join(df, lookup_df, "item", "run")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "item", "left"))
    )
    partition_ids = [
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.item == 7
    ]
    assert len(set(partition_ids)) >= min(spark.sparkContext.defaultParallelism, 8) / 2


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (grading.metrics_by_slide, grading_sql.METRICS_BY_SLIDE),
        (grading.missed_infections, grading_sql.FALSE_NEGATIVES),
    ],
    ids=["slides", "misses"],
)
def test_queries_match_sql_when_manifest_is_not_broadcast(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), sql, any_dir)
