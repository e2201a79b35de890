"""Tests for skewed keys with broadcast joins disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from smearlab.llm import components, frames
from smearlab.llm.jaccard import near_duplicate_components
from smearlab.operators import joins
from tests.llm.corpus import generate_text, make_df


@pytest.fixture(autouse=True)
def shuffled(spark, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing so that small inputs are planned like large ones."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    ("step", "low", "high"),
    [(components._large_star, "0L", "id"), (components._small_star, "id", "9000L")],
)
def test_hub_edges_are_spread_across_partitions(spark, tmp_path, step, low, high):
    edges = spark.range(1, 4_001).selectExpr(f"{low} AS low", f"{high} AS high")
    partition_sizes = [
        row["count"]
        for row in step(edges, f"{tmp_path}/step")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 3_000


def test_connected_components_handles_low_and_high_id_hubs(spark, tmp_path):
    edges = (
        [(5, node) for node in range(6, 50)]
        + [(node, 999) for node in range(100, 150)]
        + [(1, 49)]
    )
    actual = components.connected_components(
        spark.createDataFrame(edges, "low long, high long"), f"{tmp_path}/steps"
    )
    assert dict(actual.collect()) == dict.fromkeys(range(5, 50), 1) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )


def test_count_on_hash_aggregates_hot_key_before_join(spark, monkeypatch, capsys):
    # A one-word prefilter passes nearly every row, so the counts must be exact without relying on it.
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1)
    df = spark.range(3_000).selectExpr("xxhash64(if(id < 1000, id, 0L)) AS shingle")
    counts = frames.count_on_hash(
        df, spark.range(-100, 100).selectExpr("xxhash64(id) AS shingle"), "shingle"
    )
    counts.explain()
    plan = capsys.readouterr().out
    assert plan.index("SortMergeJoin") < plan.index("partial_count")
    assert sorted(row["count"] for row in counts.collect()) == [1] * 99 + [2_001]


def test_large_duplicate_cluster_forms_one_component(spark):
    rows = [
        (index, generate_text(index if index % 3 else "copied")) for index in range(90)
    ]
    actual = (
        near_duplicate_components(make_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == [(index, index if index % 3 else 0) for index in range(90)]
