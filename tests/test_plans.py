"""Plan shapes that matter at scale: one shuffle of the rows, hot keys split,
filters pushed to the scan, no Python in batch plans."""


import pytest
from pyspark.sql import functions as F

from rollstream.plans import names, people, sales, topics


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("query", [names.rolling_name_count, sales.monthly_profit_stats,
                                   sales.average_profit_per_month, topics.topic_word_count_batch])
def test_running_aggregate_shuffles_rows_once(spark, small, no_broadcast, query):
    plan = plan_text(query(spark, small))
    lines = plan.splitlines()
    below = [child for line, child in zip(lines, lines[1:]) if "- Exchange hashpartitioning" in line]
    # What is exchanged besides the rows is already combined: totals by bucket
    # and by key, their prefix, and messages without their copies.
    assert len([child for child in below if "Aggregate(" not in child and "__before" not in child]) == 1
    # The join back on (key, bucket) uses the window's partitioning.
    assert len(below) == 4 + (query is topics.topic_word_count_batch)
    assert len([line for line in lines if "- Window [" in line and "currentrow$" in line]) == 1


@pytest.mark.parametrize("query", [names.name_count, names.rolling_name_count, people.person_location_join,
                                   sales.monthly_profit_stats, topics.topic_word_totals, topics.json_name_totals])
def test_batch_plans_stay_in_the_jvm(spark, small, query):
    plan = plan_text(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_prefix_filter_reaches_the_scan(spark, small):
    plan = plan_text(names.name_count(spark, small))
    assert "PushedFilters: [IsNotNull(line), StringStartsWith(line,N)]" in plan


def test_hot_join_key_is_split(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        # One id holds a third of the location lines.
        locations = spark.range(0, 60000).select(
            F.col("id").alias("line_id"),
            F.concat_ws(",", F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")), F.lit("Oslo")).alias("line"),
        )
        persons = spark.range(0, 500).select(
            F.col("id").alias("line_id"), F.concat_ws(",", "id", F.lit("Ann")).alias("line")
        )
        df = people.person_location_rows(persons, locations, "full")
        rows = df.collect()
        from collections import Counter

        loc = Counter(7 if i % 3 == 0 else i for i in range(60000))
        per = Counter(range(500))
        pairs = sum(n * per[k] for k, n in loc.items())
        only_loc = sum(n for k, n in loc.items() if k not in per)
        only_per = sum(n for k, n in per.items() if k not in loc)
        assert len(rows) == pairs + only_loc + only_per
        assert "SortMergeJoin(skew=true)" in plan_text(df)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_join_sides_are_shuffled_once(spark, small, no_broadcast):
    plan = plan_text(people.person_location_join(spark, small))
    # Person rows and location rows each once, plus the two distinct-id sides.
    assert plan.count("- Exchange hashpartitioning") == 4
    assert plan.count("ReusedExchange") == 2
