import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from dockledger.operators import hot_keys
from dockledger.operators.components import connected_components
from dockledger.operators.copies import (
    ascending_nulls_last,
    first_per_key,
    flag_first_per_key,
    repeat_rows,
)
from dockledger.operators.fusion import break_codegen_fusion
from dockledger.operators.joins import (
    large_join,
    filter_by_keys,
    salted_join,
    skew_join,
)
from dockledger.operators.medians import LARGE_GROUP_THRESHOLD, exact_medians
from dockledger.operators.ordering import dense_rank, with_row_numbers
from tests.compare import assert_same, sorted_rows


@pytest.fixture
def many_partitions(configure):
    """Prevent AQE from coalescing the small test shuffles into one partition."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def counted_as_large(monkeypatch):
    """Force hot key detection on the small test tables."""
    monkeypatch.setattr(hot_keys, "MIN_COUNTED_BYTES", 0)


def max_partition_size(df) -> int:
    """Return the row count of the largest partition.

    All columns are collected so that column pruning cannot remove the steps that produce them.
    """
    rows = sorted_rows(df.select(spark_partition_id(), "*"))
    return max(Counter(partition_id for partition_id, *_ in rows).values())


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    amounts_df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 7, id % 500) AS x"
    )
    numbered_df = with_row_numbers(amounts_df, [desc("x")], "n", totals=["x"])
    sorted_amounts = sorted((x for (x,) in sorted_rows(amounts_df)), reverse=True)
    expected = zip(
        range(1, 3001),
        sorted_amounts,
        accumulate(sorted_amounts),
        [sum(sorted_amounts)] * 3000,
    )
    assert sorted_rows(numbered_df.select("n", "x", "running_x", "total_x")) == list(
        expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbering_distributes_identical_rows_across_partitions(spark):
    numbered_df = with_row_numbers(
        spark.range(4000, numPartitions=8).selectExpr("1 AS x"), ["x"], "n"
    )
    assert sorted_rows(numbered_df.select("n")) == [(n,) for n in range(1, 4001)]
    assert max_partition_size(numbered_df) <= 1500


@pytest.mark.usefixtures("many_partitions")
def test_dense_rank_matches_window_function(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) AS team", "nullif(id % 70, 5) AS score"
    )
    rank_expr = "dense_rank() OVER (PARTITION BY team ORDER BY score NULLS LAST)::BIGINT AS rank"
    assert_same(
        dense_rank(df, "score", ["team"], "rank"), df.selectExpr("*", rank_expr)
    )


@pytest.mark.usefixtures("many_partitions", "counted_as_large")
def test_deduplication_selects_one_row_per_key_without_partition_skew(spark):
    duplicates_df = spark.range(16_000, numPartitions=32).selectExpr(
        "if(id % 4 > 0, NULL, id % 1000) AS key", "nullif(id % 7, 0) AS version"
    )
    flagged_df = flag_first_per_key(
        duplicates_df, ["key"], ascending_nulls_last("version"), "first"
    )
    expected_df = duplicates_df.groupBy("key").agg(F.min("version").alias("version"))
    assert_same(flagged_df.drop("first"), duplicates_df)
    assert_same(flagged_df.filter("first").drop("first"), expected_df)
    assert_same(
        first_per_key(duplicates_df, ["key"], ascending_nulls_last("version")),
        expected_df,
    )
    assert max_partition_size(flagged_df.filter("NOT first")) < 6_000


def test_only_hot_keys_get_salt_counts_proportional_to_frequency(spark):
    df = spark.range(64_000).selectExpr("id", "if(id < 15500, 0, id) AS key")
    assert hot_keys.find_hot_buckets(df, ["id"]).first().lots == {}
    assert list(hot_keys.find_hot_buckets(df, ["key"]).first().lots.values()) == [16]


def test_repeat_rows_is_exact_and_splits_large_counts_across_partitions(table):
    repeat_counts = {"a": 1, "b": 10, "c": 11, "d": 1000}
    repeated_df = repeat_rows(
        table("name string, times long", *repeat_counts.items()), "times", per_task=10
    )
    assert Counter(name for (name,) in sorted_rows(repeated_df)) == repeat_counts
    assert max_partition_size(repeated_df) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join_across_integer_widths(table, how):
    left_df = table(
        "k string, n long, a int", ("x", 1, 1), ("x", 1, 2), ("y", 2, 3), (None, 1, 4)
    )
    right_df = table(
        "k string, n int, b int", ("x", 1, 5), ("x", 1, 6), ("y", 3, 7), (None, 1, 8)
    )
    assert_same(
        skew_join(left_df, right_df, ["k", "n"], how),
        left_df.join(right_df, ["k", "n"], how),
    )


def test_null_safe_key_matching_is_opt_in(table):
    df = table("k string", ["x"], [None])
    keys_df = table("k string", [None], [None])
    assert sorted_rows(filter_by_keys(df, keys_df, ["k"])) == []
    assert sorted_rows(filter_by_keys(df, keys_df, ["k"], nulls_match=True)) == [
        (None,)
    ]


def test_skew_join_rejects_hash_incompatible_key_types(table):
    with pytest.raises(TypeError):
        skew_join(table("k string", ["1"]), table("k int", [1]), ["k"])


@pytest.mark.parametrize(
    ("rows", "method"), [(100, "ShuffledHashJoin"), (10**5, "SortMergeJoin")]
)
def test_large_join_uses_hash_join_only_when_build_side_fits(
    spark, configure, rows, method
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16k",
        }
    )
    count_df = (
        large_join(spark.range(10**5), spark.range(rows), ["id"]).groupBy().count()
    )
    count_df.collect()
    assert (
        method
        in count_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )


@pytest.mark.parametrize("join", [skew_join, large_join])
def test_skewed_partition_is_split_between_aggregations_on_join_key(
    spark, configure, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 0, id) AS k", "id"
    )
    counts_df = facts_df.groupBy("k").count()

    def uses_aqe_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("k").agg(F.sum(col("id") * col("count")))
        totals_df.collect()
        return "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()

    assert uses_aqe_skew_join(join(facts_df, counts_df, ["k"]))
    assert not uses_aqe_skew_join(facts_df.join(counts_df, "k"))


@pytest.mark.usefixtures("many_partitions", "counted_as_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_and_balances_partitions(
    spark, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id % 4001 END AS k"
    left_df = spark.range(40_000, numPartitions=4).selectExpr(key_expr, "id")
    right_df = spark.range(2500).selectExpr("(id % 2000 * 2)::INT AS k", "id AS b")
    joined_df = salted_join(left_df, right_df, ["k"], how, spread_by=["id"])
    assert_same(joined_df, left_df.join(right_df, "k", how))
    assert max_partition_size(joined_df) < 0.25 * joined_df.count()


@pytest.mark.usefixtures("counted_as_large")
def test_salted_join_is_correct_with_inaccurate_key_frequencies(spark):
    left_df = spark.range(100).selectExpr("id % 9 AS k", "id")
    right_df = spark.range(7).toDF("k")
    for biased_sample_df in (left_df.filter("k = 3"), left_df.filter("k < 0")):
        joined_df = salted_join(
            left_df, right_df, ["k"], spread_by=["id"], census=biased_sample_df
        )
        assert_same(joined_df, left_df.join(right_df, "k"))


def test_medians_are_exact(table):
    rng = random.Random(3)
    prices = {
        n: [Decimal(rng.randrange(9)) / 100 for _ in range(n)] for n in range(1, 30)
    }
    rows = [(n, price) for n in prices for price in [*prices[n], None]]
    medians_df = exact_medians(
        table("n int, price decimal(12,2)", *rows), ["n"], "price"
    )
    assert sorted_rows(medians_df) == [
        (n, n, statistics.median(prices[n])) for n in prices
    ]


def test_medians_are_exact_for_large_groups(spark):
    size = LARGE_GROUP_THRESHOLD + 2
    team = f"CASE WHEN id < {size} THEN NULL WHEN id <= {2 * size} THEN 0 ELSE id % 3 + 1 END"
    prices_df = spark.range(2 * size + 50).selectExpr(
        f"{team} AS team", "(xxhash64(id) % 100000000 / 100)::DECIMAL(12, 2) AS price"
    )
    prices_by_team = {}
    for team, price in prices_df.collect():
        prices_by_team.setdefault(team, []).append(price)
    expected = {
        (team, len(values), statistics.median(values))
        for team, values in prices_by_team.items()
    }
    assert set(sorted_rows(exact_medians(prices_df, ["team"], "price"))) == expected


def test_break_codegen_fusion_preserves_partitioning(spark):
    assert (
        max_partition_size(break_codegen_fusion(spark.range(700, numPartitions=7)))
        == 100
    )


def test_connected_components_handles_chains_stars_and_random_edges(table):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1150), 150)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2200, n) for n in range(2000, 2200)] + [(9, 9), (5000, 5000), (1, 0)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(160)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert sorted_rows(connected_components(table("a int, b int", *edges))) == expected
