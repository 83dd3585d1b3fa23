import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfwatch.operators import graphs, joins, rows
from shelfwatch.operators.ordered import OrderedGroups
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.session import configured
from tests.compare import assert_same_rows, collect_rows

NO_COALESCING_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about a third of the rows have key 0 and a sixth have a null key."""
    rng, values = random.Random(0), [None, *range(9)]
    records = [
        (
            rng.choice([0, 0, None, *rng.sample(range(1, 60), 3)]),
            step,
            rng.choice(values),
        )
        for step in rng.sample(range(1_000), 360)
    ]
    return spark.createDataFrame(records, "key int, step int, value int").cache()


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_profile_finds_exactly_the_hot_keys(skewed, at_scale):
    hot_df = skewed.where(KeyProfile.of(skewed, ["key"]).is_hot)
    assert {row.key for row in hot_df.collect()} == {0, None}


def test_small_groups_are_not_flagged_as_hot_keys(skewed):
    profile = KeyProfile.of(skewed, ["key"])
    assert not profile.is_skewed and skewed.where(profile.is_hot).isEmpty()


def test_many_shuffle_partitions_lower_hot_key_threshold(spark, at_scale):
    # Each of 1,500 keys holds 0.04% of the rows, over three times the average partition size.
    keys_df = spark.range(4_000_000).select(
        expr("if(id < 2400000, id % 1500, id)").alias("key")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8000"}):
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
        ):
            profile = KeyProfile.of(keys_df, ["key"])
    assert profile.row_bound == 4_000_000
    assert_same_rows(
        keys_df.where(profile.is_hot).distinct(), [(key,) for key in range(1_500)]
    )


def test_a_few_rows_of_long_text_are_too_large_to_broadcast(spark):
    def make_text_df(length):
        return spark.range(5).select(
            "id", repeat(col("id").cast("string"), length).alias("it")
        )

    assert joins.is_broadcastable(make_text_df(10)) and joins.is_broadcastable(
        spark.range(0)
    )
    assert not joins.is_broadcastable(make_text_df(1_000_000))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [joins.lookup_join, joins.dimension_join])
def test_joins_match_native_join(spark, skewed, any_scale, join, how):
    lookup_rows = [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(join(skewed, lookup_df, ["key"], how), expected)


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="both int and bigint"):
        joins.lookup_join(skewed, spark.range(3).toDF("key"), ["key"])


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, at_scale):
    facts_df = spark.range(0, 48_000, 1, 24).select(
        expr("if(id % 2 = 0, 0, id)").alias("key")
    )
    lookup_df = facts_df.groupBy("key").count()
    with configured(spark, NO_COALESCING_CONF):
        assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.5
        assert (
            max_partition_fraction(joins.lookup_join(facts_df, lookup_df, ["key"]))
            < 0.2
        )


def test_tiled_join_distributes_hot_key_across_partitions(spark, at_scale):
    df = spark.range(1_530).select(expr("if(id < 1500, 0, id)").alias("key"), "id")
    with configured(spark, NO_COALESCING_CONF):
        pairs_df = joins.tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
        assert pairs_df.count() == pairs_df.distinct().count() == 1_500**2 + 30
        assert max_partition_fraction(pairs_df) < 0.5


def test_prefilter_preserves_all_matching_rows(spark, skewed, any_scale):
    keys_df = spark.createDataFrame([(0,), (7,), (7,)], "key int")
    filtered_df = joins.prefilter_by_keys(skewed, keys_df, ["key"], 3)
    assert_same_rows(
        filtered_df.join(keys_df, "key"), collect_rows(skewed.join(keys_df, "key"))
    )


def test_new_rows_match_set_difference(spark, any_scale):
    schema = "name string, price double, day int"
    existing_df = spark.createDataFrame(
        [("a", 0.0, 1), (None, None, 2), ("b", 1.0, 9)], schema
    )
    batch = [
        ("a", -0.0, 1),
        (None, None, 2),
        (None, 0.0, 2),
        ("b", 1.0, 3),
        ("b", 1.0, 3),
    ]
    new_df = joins.get_new_rows(
        spark.createDataFrame(batch, schema), existing_df, existing_df.columns, ["day"]
    )
    assert_same_rows(new_df, [(None, 0.0, 2), ("b", 1.0, 3)])


def test_ordered_groups_match_native_window_functions(skewed, any_scale):
    value = col("value")
    amount = coalesce("value", lit(0))
    sparse_value = when(col("step") % 97 == 0, value)
    result = (
        OrderedGroups.of(skewed, ["key"], ["step"])
        .previous("before", "value")
        .following("after", "value")
        .running_sum("total", amount)
        .running_max("peak", sparse_value)
        .group_max("top", sparse_value)
    )
    window = Window.partitionBy("key").orderBy("step")
    expected = skewed.select(
        "*",
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
        F.sum(amount).over(window),
        F.max(sparse_value).over(window),
        F.max(sparse_value).over(Window.partitionBy("key")),
    )
    assert_same_rows(result.rows(), collect_rows(expected))


def test_ordered_groups_propagate_values_across_empty_blocks(skewed, at_scale):
    predicate = ~col("step").between(100, 900)
    result = OrderedGroups.of(skewed, ["key"], ["step"]).where(predicate)
    window = Window.partitionBy("key").orderBy("step")
    expected = skewed.where(predicate).select(
        "*", row_number().over(window), lag(struct("step")).over(window)
    )
    assert_same_rows(
        result.numbered("n").previous("before", "step").rows(), collect_rows(expected)
    )


def test_ordered_groups_split_hot_keys_into_small_blocks(skewed, at_scale):
    blocks_df = OrderedGroups.of(skewed, ["key"], ["step"]).blocks
    assert (
        max(row["count"] for row in blocks_df.groupBy("_block").count().collect()) < 40
    )


def test_latest_with_ties(skewed, any_scale):
    latest_df = skewed.groupBy("key").agg(F.max("value").alias("value"))
    expected = skewed.join(latest_df, ["key", "value"]).select(skewed.columns)
    assert_same_rows(
        rows.get_latest_with_ties(skewed, ["key"], "value"), collect_rows(expected)
    )


def test_row_index_is_ordered_and_contiguous(skewed, any_scale):
    values_df = skewed.select("value").dropna()
    expected = [
        (*row, position) for position, row in enumerate(sorted(collect_rows(values_df)))
    ]
    assert_same_rows(rows.with_row_index(values_df, ["value"], "position"), expected)


def test_row_index_distributes_duplicate_rows_across_partitions(spark, at_scale):
    duplicates_df = spark.range(0, 4_000, 1, 16).select(lit("same").alias("text"))
    indexed_df = rows.with_row_index(duplicates_df, ["text"], "position")
    assert_same_rows(indexed_df, [("same", position) for position in range(4_000)])
    assert len(indexed_df.inputFiles()) == 4


@pytest.mark.parametrize("counts", [[1, 3], [1, 255, 256, 257, 5_000]])
def test_repeat_rows_produces_requested_counts(spark, counts):
    counts_df = spark.createDataFrame(list(enumerate(counts)), "id int, copies long")
    repeated_df = rows.repeat_rows(counts_df, "copies", max(counts))
    assert_same_rows(repeated_df.groupBy("id").count(), enumerate(counts))


@given(st.dictionaries(st.integers(0, 15), st.integers(0, 20)))
@example(
    {node: node + 1 for node in range(70)} | {100: 101, 101: 100, 102: 100, 103: 103}
)
def test_follow_links_matches_sequential_traversal(spark, any_scale, links):
    def traverse(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    result = graphs.follow_links(
        spark.createDataFrame(list(links.items()), "node int, target int")
    )
    assert_same_rows(result, [(node, *traverse(node)) for node in links])


@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=25))
@example([(step * 37 % 64, (step + 1) * 37 % 64) for step in range(63)])
@example([(99, leaf) for leaf in range(30)])
def test_connected_components_match_python_reference(spark, any_scale, edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            edge.union(*overlapping)
        ]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    result = graphs.connected_components(
        spark.createDataFrame(edges, "node int, target int")
    )
    assert_same_rows(result, expected)
