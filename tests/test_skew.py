"""Test the operators that mitigate data skew, so a hot key cannot overload a task."""

import random
from itertools import accumulate

from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    struct,
)

from starsift.operators import joins
from starsift.operators.ordering import RankFinder, running_totals, top_per_group
from starsift.sources.tables import create_local_df
from tests.support import assert_same_rows


def test_salted_join_matches_unsalted_join(spark, nothing_is_small):
    keys = ["hot"] * 40 + [None] * 20 + ["cold", "unmatched"]
    df = create_local_df(spark, enumerate(keys), "id long, key string")
    lookup_df = create_local_df(
        spark, enumerate(["hot", "hot", "cold", None]), "value int, key string"
    )
    for how in ("inner", "left"):
        joined_df = joins.LookupTable(lookup_df).join(df, ["key"], ["id"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(6000).withColumn("key", greatest(col("id") - 4000, lit(0)))
    joined_df = joins.salted_join(df, session.range(2000).toDF("key"), ["key"], ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_only_tables_within_size_limit_are_broadcast(spark):
    df = spark.range(1000)
    assert joins.LookupTable(df.withColumn("text", repeat(lit("a"), 1000))).is_small
    long_text = repeat(lit("a"), 100_000)
    for value in (long_text, array(long_text), struct(array(struct(long_text)))):
        assert not joins.LookupTable(df.withColumn("value", value)).is_small


def test_running_totals_accumulate_across_bucket_boundaries(spark):
    df = spark.range(-50, 50).withColumn("parity", pmod("id", 2))
    totals_df = running_totals(
        df, ["parity"], "id", floor(col("id") / 7), {"total": "id"}
    )
    groups = (range(-50, 50, 2), range(-49, 50, 2))
    expected = [
        pair for ids in groups for pair in zip(ids, accumulate(ids), strict=True)
    ]
    assert_same_rows(totals_df.select("id", "total"), expected)


def test_running_totals_balance_partitions_for_clustered_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(8000).withColumn("value", 30 + col("id") / 1e9)
    totals_df = running_totals(df, [], "value", None, {"total": "id"})
    assert_same_rows(
        totals_df.select("id", "total"), enumerate(accumulate(range(8000)))
    )
    partition_sizes = (
        totals_df.groupBy(spark_partition_id()).agg(count("total")).collect()
    )
    assert max(size for _, size in partition_sizes) < 4000


def test_rank_finder_handles_clustered_and_extreme_keys(spark):
    rng = random.Random(1)
    clustered_keys = {
        -(2**63),
        2**63 - 1,
        *range(-20, 20),
        *rng.sample(range(10**12), 500),
    }
    keys = {"a": sorted(clustered_keys), "b": [5]}
    rows = [(name, key) for name in keys for key in keys[name]]
    finder = RankFinder(
        create_local_df(spark, rows, "name string, k long"), "name", col("k")
    )
    target_ranks = [
        ("b", 1),
        *(("a", rank) for rank in (1, 2, 20, 21, 22, 30, 300, len(clustered_keys))),
    ]
    assert finder.sizes == {"a": len(clustered_keys), "b": 1}
    assert finder.keys_at(target_ranks) == {
        (name, rank): keys[name][rank - 1] for name, rank in target_ranks
    }


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(10**9).withColumn("parity", col("id") % 2)
    top_per_group(df, ["parity"], ["id"], 1000).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("1000, Partial")
