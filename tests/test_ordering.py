"""Range-partitioned ranks and running totals match a global sort, and skewed groups span multiple partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from smearlab.operators.joins import salted_join
from smearlab.operators.ordering import RANGE_ID_COLUMN, SortRanges, add_row_numbers
from tests.odd_tables import NAMES
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    groups = ["hot"] * 5 + [None, None, *"abcdefgh"]
    return [
        (rng.choice(groups), rng.choice([*NAMES, None]), index, rng.randrange(5))
        for index in range(600)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(
        rows, "part string, name string, id bigint, amount int"
    )


def sorted_groups(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1] or "", row[2]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_running_totals_and_leads_cross_range_boundaries(spark, rows, small_ranges):
    df = make_df(spark, rows)
    ranges = SortRanges(df, ["part"], ["name", "id"])
    actual = collect_by_key(
        ranges.accumulate(
            ranges.assign(df), {"sum": col("amount")}, {"next": col("id")}
        ),
        "id",
    )

    assert (
        len({row[RANGE_ID_COLUMN] for row in actual.values() if row["part"] == "hot"})
        > 1
    )
    for group in sorted_groups(rows):
        running_totals = list(accumulate(row[3] for row in group))
        next_ids = [row[2] for row in group[1:]] + [None]
        assert [actual[row[2]]["sum"] for row in group] == running_totals
        assert [actual[row[2]]["next"] for row in group] == next_ids
        assert {actual[row[2]]["sum_total"] for row in group} == {running_totals[-1]}


def test_global_row_numbers_follow_code_point_order(spark, rows, small_ranges):
    actual = collect_by_key(
        add_row_numbers(make_df(spark, rows), "place", ["name", "id"], start=0), "id"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "", row[2]))
    assert [actual[row[2]]["place"] for row in sorted_rows] == list(range(len(rows)))


def test_ranks_are_exact_with_ranges_sampled_from_subset(spark, rows, small_ranges):
    df = make_df(spark, rows)
    actual = collect_by_key(
        SortRanges(df.filter("part = 'c'"), ["part"], ["name", "id"]).number(
            df, "place"
        ),
        "id",
    )
    for group in sorted_groups(rows):
        assert [actual[row[2]]["place"] for row in group] == list(
            range(1, len(group) + 1)
        )


def test_keys_at_ranks(spark, rows, small_ranges):
    df = make_df(spark, rows)
    expected = {
        (group[0][0], rank): group[rank - 1][1:3]
        for group in sorted_groups(rows)
        for rank in (1, len(group) // 2, len(group))
    }
    assert SortRanges(df, ["part"], ["name", "id"]).keys_at(df, expected) == expected


def test_ranges_stay_balanced_for_skewed_group_with_nearly_equal_scores(spark):
    scores_df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS run", "0.5 + id * 1e-15 AS score"
    )
    ranges = SortRanges(scores_df, ["run"], ["score"])
    max_range_size = (
        ranges.assign(scores_df)
        .groupBy(RANGE_ID_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert ranges.count >= 4
    assert max_range_size < 2.5 * 600_000 / ranges.count


@pytest.mark.parametrize(
    "other_items", [500, 20], ids=["among cold keys", "among warm keys"]
)
def test_salted_join_matches_inner_join_and_distributes_hot_key(spark, other_items):
    item_expr = f"IF(id % 3 = 0, 449, nullif(id % {other_items}, 1)) AS item"
    requests_df = spark.range(6000).selectExpr("id AS request", item_expr)
    items_df = spark.range(450).selectExpr("id AS item", "id * 2 AS value")
    joined_df = salted_join(requests_df, items_df, "item", "request")
    assert sorted(joined_df.collect()) == sorted(
        requests_df.join(items_df, "item").collect()
    )

    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
