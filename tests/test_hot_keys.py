"""Tests for skew-resistant replacements for windows and joins, where one hot key holds a third of the rows."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens import configure
from postlens.analytics.tracking import MENTION_COLUMNS, match_keywords
from postlens.operators.companies import EVIDENCE_COLUMNS, match_companies
from postlens.operators.id_filter import IdFilter
from postlens.operators.joins import prefilter, split_by_requests, with_group_totals
from postlens.operators.latest import current_posts
from postlens.operators.ordering import OrderedGroups, as_of_join, number_rows
from postlens.operators.substring_join import SearchSpec, find_candidate_pairs
from postlens.queries.analysis import top_posts_per_company
from postlens.scratch import materialize
from postlens.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    collect_column,
    get_formatted_plan,
    run_reference_sql,
)


def make_skewed_df(session, num_rows=3_000):
    key = F.when(F.col("id") % 3 == 0, 50).otherwise(F.col("id") % 97)
    value = F.when(F.col("id") % 401 == 0, F.col("id"))
    return session.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("turn"), value.alias("value")
    )


def test_ordered_groups_match_native_window_functions(cluster_like):
    df = make_skewed_df(cluster_like).where("key between 45 and 55")
    value = F.col("value")
    groups = (
        OrderedGroups.of(df, ["key"], ["turn"])
        .numbered("pos")
        .running_totals(total=value)
    )
    window = Window.partitionBy("key").orderBy("turn")
    expected_columns = {
        "pos": F.row_number().over(window),
        "total": F.zeroifnull(F.sum(value).over(window)),
        "before": F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.first(value, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(
        groups.previous("before", value).following("after", value).rows(),
        df.withColumns(expected_columns),
    )


def test_number_rows_spreads_single_group_across_partitions(cluster_like):
    df = make_skewed_df(cluster_like)
    numbered_df = number_rows(df, [], ["turn"], "pos").withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_column(numbered_df.orderBy("turn"), "pos") == list(range(1, 3_001))
    assert len(set(collect_column(numbered_df, "task"))) > 1


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_event(cluster_like, forward):
    rng = random.Random(2)
    events = [
        {"key": rng.choice("aaab"), "at": rng.randrange(10, 30), "id": n}
        for n in range(40)
    ]
    probes = [
        {"key": rng.choice("aaabc"), "asked": rng.randrange(40), "probe": n}
        for n in range(300)
    ]

    def join_nearest_event(probe):
        candidates = [
            (event["at"], event["id"])
            for event in events
            if event["key"] == probe["key"]
        ]
        next_event = min(
            (event for event in candidates if event[0] >= probe["asked"]),
            default=(None, None),
        )
        previous_event = max(
            (event for event in candidates if event[0] <= probe["asked"]),
            default=(None, None),
        )
        return probe | dict(
            zip(["at", "id"], next_event if forward else previous_event)
        )

    input_dfs = (
        cluster_like.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (probes, events)
    )
    assert_same_rows(
        as_of_join(*input_dfs, "key", "asked", ("at", "id"), forward),
        map(join_nearest_event, probes),
    )


def test_group_totals_use_aqe_skew_join(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    totals_df = with_group_totals(
        make_skewed_df(session, 30_000), "key", size=F.count("*")
    )
    assert max(collect_column(totals_df, "size")) > 10_000
    assert "skew=true" in get_formatted_plan(totals_df)


def test_undersized_prefilter_has_more_false_positives_but_no_false_negatives(
    cluster_like,
):
    df = cluster_like.range(20_000).toDF("key")
    requests_df = df.where("key % 100 = 0")
    passed_keys = [
        set(collect_column(prefilter(df, requests_df, "key", num_words), "key"))
        for num_words in (4096, 32, 4)
    ]
    assert all(keys >= set(range(0, 20_000, 100)) for keys in passed_keys)
    assert (
        len(passed_keys[0]) <= 205 < len(passed_keys[1]) < 2_000 < len(passed_keys[2])
    )


def test_prefilter_false_positive_rate_stays_low_as_key_count_grows(spark):
    df = spark.range(2_000_000).toDF("key")
    for num_keys in (20_000, 1_000_000):
        num_passed = prefilter(df, df.where(F.col("key") < num_keys), "key").count()
        assert 0 <= (num_passed - num_keys) / (2_000_000 - num_keys) < 0.01


def test_id_filter_stays_exact_and_within_size_limit_as_ids_grow_100x(cluster_like):
    log_df = materialize(cluster_like.range(-200_000, 200_000, numPartitions=8))
    range_counts = []
    for step in (1_000, 100, 10):
        id_filter = IdFilter.of(
            log_df.where(F.col("id") % step == 0), "id", most_bytes=16_000
        )
        chunk_dfs = id_filter.portions(log_df)
        ids_per_chunk = [chunk_df.toArrow()["id"].to_pylist() for chunk_df in chunk_dfs]
        assert (
            sorted(sum(ids_per_chunk, [])) == list(range(-200_000, 200_000, step))
            and id_filter.count == 400_000 // step
        )
        assert max(map(len, ids_per_chunk)) <= 16_000 / 2
        assert not any(
            "hashpartitioning" in get_formatted_plan(chunk_df) for chunk_df in chunk_dfs
        )
        range_counts.append(len(chunk_dfs))
    assert range_counts == [1, 1, 6] and "GreaterThanOrEqual(id," in get_formatted_plan(
        chunk_dfs[-1]
    )
    assert id_filter.without(log_df.where("id <> -10")).pick(log_df).collect() == [
        (-10,)
    ]


def test_id_filter_joins_unclustered_ids_in_single_scan(cluster_like):
    log_df = materialize(
        cluster_like.range(20_000, numPartitions=12).select(
            F.xxhash64("id").alias("id")
        )
    )
    requested_df = log_df.where("id % 7 = 0")
    (chunk_df,) = IdFilter.of(requested_df, "id", most_bytes=16_000).portions(log_df)
    assert_same_rows(chunk_df, requested_df)
    assert "Broadcast" not in get_formatted_plan(chunk_df)


@pytest.mark.parametrize("at_start", [False, True])
def test_shared_name_prefix_does_not_inflate_candidate_pairs(cluster_like, at_start):
    name = F.format_string("international lantern works no. %04d ltd", "id")
    terms_df = cluster_like.range(5_000).select(name.alias("name"))
    terms_df = terms_df.union(
        cluster_like.sql("select 'a phrase in every post, nearly'")
    )
    text = F.concat(name, F.lit(" says: a phrase in every post, always"))
    posts_df = cluster_like.range(4_000, 7_000).select(
        F.col("id").cast("string").alias("url"), text.alias("text")
    )
    candidates_df = find_candidate_pairs(
        posts_df, terms_df, [SearchSpec("name", F.col("text"), at_start)]
    )
    assert sorted(map(int, collect_column(candidates_df, "url"))) == list(
        range(4_000, 5_000)
    )


@pytest.mark.parametrize("words", [4096, 4])
def test_split_by_requests_emits_each_row_once_with_requested_rows_in_first_part(
    cluster_like, words
):
    df = cluster_like.range(2_000).select("id", F.nullif("id", F.lit(100)).alias("key"))
    part_dfs = split_by_requests(df, df.where("id % 100 = 0"), "key", words)
    candidate_ids, remaining_ids = (
        collect_column(part_df, "id") for part_df in part_dfs
    )
    assert sorted(candidate_ids + remaining_ids) == list(range(2_000))
    assert (
        set(candidate_ids) >= set(range(0, 2_000, 100)) and len(remaining_ids) > 1_500
    )


def test_match_companies_long_list_path_matches_reference_sql(cluster_like, odd_dir):
    posts_df = current_posts(
        read_table(cluster_like, odd_dir, "post_records"), *EVIDENCE_COLUMNS
    )
    matches_df = match_companies(
        posts_df, read_table(cluster_like, odd_dir, "tracked_companies"), short_list=2
    )
    assert_same_rows(
        matches_df.select("url", "company_id", "match_rule"),
        run_reference_sql("match_companies", odd_dir),
    )
    plan = get_formatted_plan(matches_df)
    assert "anchor" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan
    )
    assert broadcast_inputs and all(
        re.fullmatch(r"_word#\w+, _bits#\w+", columns) for columns in broadcast_inputs
    )


def test_match_keywords_long_list_path_matches_reference_sql(cluster_like, odd_dir):
    posts_df = current_posts(
        read_table(cluster_like, odd_dir, "post_records"), *MENTION_COLUMNS
    )
    matches_df = match_keywords(
        posts_df, read_table(cluster_like, odd_dir, "tracked_keywords"), short_list=2
    )
    assert_same_rows(
        matches_df.select("url", "keyword_id"),
        run_reference_sql("keyword_mentions", odd_dir),
    )


def test_top_posts_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_formatted_plan(
        top_posts_per_company(spark, sample_dir)
    )
