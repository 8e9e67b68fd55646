"""Tests for the generic operators against brute-force reference implementations."""

import random
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest

from stintworks.operators.as_of import as_of_join
from stintworks.operators.binning import compute_bin_edges, bin_number
from stintworks.operators.components import label_components_by_keys
from stintworks.operators.frames import with_pushdown_barrier, literal_frame
from stintworks.operators.itemsets import (
    mine_association_rules,
    mine_frequent_itemsets,
    item_text,
)
from stintworks.operators.joins import (
    size_aware_lookup_join,
    fan_out_join,
    lookup_join,
    deduplicate_and_enrich,
    split_by_bitmap_filter,
)
from stintworks.operators.kmeans import kmeans
from stintworks.operators.matching import (
    SURVIVOR_COL,
    merge_duplicates,
    match_to_survivors,
)
from stintworks.operators.running import (
    id_blocks,
    with_row_numbers,
    with_running_aggregate,
)
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.work_done import capture_stage_metrics


@pytest.mark.parametrize("bits, levels", [(10, 0), (20, 1), (40, 2), (63, 3)])
def test_row_numbers_follow_id_order_for_any_id_range(spark, bits, levels):
    rng = random.Random(bits)
    centres = [rng.randrange(-(2**bits), 2**bits - 50) for _ in range(30)]
    ids = {centre + rng.randrange(50) for centre in centres for _ in range(10)}
    rows = [(rng.choice(["hot", "hot", "cold", None]), row_id) for row_id in ids]
    df = spark.createDataFrame(rows, "team string, id bigint")
    blocks = id_blocks(df, "id")
    numbered_df = with_row_numbers(df, "n", group=["team"], order=["id"], blocks=blocks)

    assert len(blocks) == levels
    assert collect_sorted_rows(numbered_df) == [
        (*row, row_number)
        for _, group_rows in groupby(collect_sorted_rows(df), key=lambda row: row[0])
        for row_number, row in enumerate(group_rows, start=1)
    ]


def test_running_max_carries_across_all_null_blocks(spark):
    values = [None, 3, None, None, None, None, 2, 9, None, None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value int")
    blocks = ["id DIV 4", "id DIV 2"]
    running_max_df = with_running_aggregate(
        df, "top", "max", "value", group=[], order=["id"], blocks=blocks
    )
    expected = accumulate(values, lambda acc, value: max(acc or 0, value or 0))
    assert [row[2] for row in collect_sorted_rows(running_max_df)] == list(expected)


def test_as_of_join_matches_latest_event_at_or_before_each_row(spark):
    rng = random.Random(1)
    times = [None, *(float(second) for second in range(0, 400, 7))]
    rows = [
        (row_id, rng.choice([1, 1, 2, 3, None]), rng.choice(times))
        for row_id in range(150)
    ]
    events = [
        (event_id, rng.choice([1, 2, None]), rng.choice(times))
        for event_id in range(90)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "id int, site int, at double"),
        spark.createDataFrame(events, "event_id int, site int, at double"),
        "latest",
        key=["site"],
        time="at",
        tie_break="event_id",
        block_width=20,
    )

    def find_latest_event_id(site, timestamp):
        if site is None or timestamp is None:
            return None
        candidates = [
            (t, event_id)
            for event_id, s, t in events
            if s == site and t is not None and t <= timestamp
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_rows(joined_df, "id", "latest.event_id") == [
        (row_id, find_latest_event_id(*rest)) for row_id, *rest in rows
    ]


def run_asof_join(rows, events, **options):
    base_options = {
        "key": ["site"],
        "time": "at",
        "tie_break": "event_id",
        "block_width": 20,
    }
    return as_of_join(rows, events, "latest", **base_options, **options)


@pytest.mark.parametrize("options", [{}, {"row_id": ["id"], "chunk_size": 2}])
def test_as_of_join_handles_nulls_ties_and_duplicates(spark, options):
    events = [
        (1, 1, -5.0),
        (2, 1, 20.0),
        (3, 1, 20.0),
        (4, 1, 39.0),
        (5, 1, None),
        (6, None, 0.0),
    ]
    expected_by_time = {
        None: None,
        -6.0: None,
        -5.0: 1,
        19.9: 1,
        20.0: 3,
        38.0: 3,
        40.0: 4,
        1e300: 4,
    }
    rows = [
        (n, site, timestamp)
        for n in (1, 1, 2, 3, None)
        for site in (1, 2, None)
        for timestamp in expected_by_time
    ]
    df = spark.createDataFrame(rows, "id int, site int, at double")
    duplicated_events_df = spark.createDataFrame(
        events * 2, "event_id int, site int, at double"
    )

    actual = collect_sorted_rows(
        run_asof_join(df, duplicated_events_df, **options),
        "id",
        "site",
        "at",
        "latest.event_id",
    )
    assert actual == [
        (*row, expected_by_time[row[2]] if row[1] == 1 else None)
        for row in collect_sorted_rows(df)
    ]
    assert collect_sorted_rows(
        run_asof_join(df, duplicated_events_df.limit(0), **options), "latest"
    ) == [(None,)] * len(rows)
    assert run_asof_join(df.limit(0), duplicated_events_df, **options).isEmpty()


def test_as_of_join_shuffles_rows_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).selectExpr("id", "id % 5 AS site", "id / 100 AS at")
    events_df = spark.range(200).selectExpr(
        "id AS event_id", "id % 5 AS site", "DOUBLE(id) AS at"
    )
    with capture_stage_metrics(spark) as metrics:
        assert len(run_asof_join(df, events_df).collect()) == 20_000
    assert metrics["shuffled_rows"] < 1.2 * 20_000


@pytest.mark.parametrize(
    "site, at", [("1", "id / 1000"), ("1", "5"), ("1", "NULL"), ("NULL", "5")]
)
def test_as_of_join_splits_skewed_block_across_partitions(spark, configure, site, at):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(10_000).selectExpr(
        "id", f"INT({site}) AS site", f"DOUBLE({at}) AS at"
    )
    events_df = spark.range(10).selectExpr(
        "id AS event_id", "1 AS site", "DOUBLE(id) AS at"
    )
    joined_df = run_asof_join(df, events_df, row_id=["id"], chunk_size=100)
    partition_ids = [
        row.task
        for row in joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    ]
    assert len(partition_ids) == 10_000 and np.bincount(partition_ids).max() < 3_000


def test_fan_out_join_matches_inner_join(spark):
    left_df = spark.range(60).selectExpr("id", "nullif(least(id % 7, 3), 0) AS key")
    right_df = spark.range(50).selectExpr(
        "id AS partner", "nullif(greatest(id % 6, 3), 4) AS key"
    )
    columns = ("key", "id", "partner")
    expected = collect_sorted_rows(left_df.join(right_df, "key"), *columns)
    assert (
        collect_sorted_rows(
            fan_out_join(left_df, right_df, ["key"], "partner", chunk_size=4), *columns
        )
        == expected
    )


@pytest.mark.parametrize(
    "limit, strategy", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_size_aware_lookup_join_broadcasts_only_small_tables(spark, limit, strategy):
    df = spark.range(200).selectExpr("id", "least(id % 9, 3) AS key")
    lookup_df = spark.range(1, 4).selectExpr("id AS key", "id * 10 AS value")
    joined_df = size_aware_lookup_join(
        df, lookup_df, ["key"], "id", "left", max_broadcast_rows=limit
    )
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_deduplicate_and_enrich_returns_each_matched_row_once(spark):
    df = spark.range(12).selectExpr(
        "id % 6 * 50000 AS row_id", "nullif(id % 3, 0) AS key"
    )
    enriched_df = deduplicate_and_enrich(
        df,
        "row_id",
        ["key"],
        lambda keys_df: keys_df.where("NOT key <=> 2").selectExpr("*", "-key n"),
    )
    assert collect_sorted_rows(enriched_df, "row_id DIV 50000", "n") == [
        (0, None),
        (1, -1),
        (3, None),
        (4, -1),
    ]


def test_lookup_join_accepts_keys_of_different_integer_widths(spark):
    int_keys_df = spark.range(3).selectExpr("INT(id) AS id")
    assert lookup_join(spark.range(5), int_keys_df, ["id"]).count() == 3


def test_lookup_join_splits_skewed_key_when_joined_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = (
        joined_df.selectExpr("key", "id * count AS product")
        .groupBy("key")
        .sum("product")
    )
    totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_pushdown_barrier_prevents_inlining_column_into_filters(spark):
    df = spark.range(9).selectExpr("id", "sha1(STRING(id)) AS digest")
    filtered_df = with_pushdown_barrier(df, "digest").where(
        "digest > '5' AND digest < 'c'"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.where("digest > '5' AND digest < 'c'")
    )


def make_keyed_df(spark, keys_by_row: dict):
    rows = [{"id": row_id, "a": a, "b": b} for row_id, (a, b) in keys_by_row.items()]
    return literal_frame(spark, rows, "id int, a string, b int")


def make_random_keys(seed: int, num_rows: int, cardinality: int) -> dict:
    rng = random.Random(seed)
    string_keys = [None, *map(str, range(cardinality))]
    int_keys = [None, *range(cardinality)]
    return {
        row_id: (rng.choice(string_keys), rng.choice(int_keys))
        for row_id in range(num_rows)
    }


def make_chained_keys(order) -> dict:
    """Build keys so each row shares one with the previous row and the other with the next."""
    return {
        row_id: (str(index // 2), (index + 1) // 2)
        for index, row_id in enumerate(order)
    }


@pytest.mark.parametrize(
    "keys", [make_random_keys(1, 200, 6), make_random_keys(2, 200, 70), {}]
)
def test_survivor_matching_agrees_with_brute_force(spark, keys):
    matched_df = match_to_survivors(make_keyed_df(spark, keys), "id", ["a", "b"])
    assert dict(
        collect_sorted_rows(matched_df, "id", SURVIVOR_COL)
    ) == brute_force.resolve_duplicates(keys)


def test_survivor_matching_resolves_chain_longer_than_one_batch(spark):
    keys = make_chained_keys(range(500))
    matched_df = match_to_survivors(
        make_keyed_df(spark, keys), "id", ["a", "b"], rows_per_walk=201
    )
    assert dict(
        collect_sorted_rows(matched_df, "id", SURVIVOR_COL)
    ) == brute_force.resolve_duplicates(keys)


def test_survivor_matching_resolves_interleaved_independent_chains(spark):
    chain = make_chained_keys(range(60)).items()
    keys = {
        5 * row_id + n: (f"{n}:{a}", 1000 * n + b)
        for n in range(5)
        for row_id, (a, b) in chain
    }
    matched_df = match_to_survivors(make_keyed_df(spark, keys), "id", ["a", "b"])
    assert dict(
        collect_sorted_rows(matched_df, "id", SURVIVOR_COL)
    ) == brute_force.resolve_duplicates(keys)


def test_merge_duplicates_fills_only_nulls_and_keeps_null_keys_separate(spark):
    df = make_keyed_df(
        spark, {1: ("x", None), 2: ("x", 5), 3: ("x", 4), 4: (None, 1), 5: (None, 2)}
    )
    merged_df = merge_duplicates(
        match_to_survivors(df, "id", ["a"]), "id", df.columns, rows="count(*)"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "x", 5, 3),
        (4, None, 1, 1),
        (5, None, 2, 1),
    ]


@pytest.mark.parametrize(
    "keys",
    [
        make_random_keys(3, 120, 110),
        make_chained_keys(random.Random(4).sample(range(300), 300)),
    ],
)
def test_connected_components_include_all_reachable_rows(spark, keys):
    expected_labels = {row_id: row_id for row_id in keys}
    for left_id, right_id in combinations(keys, 2):
        if any(a is not None and a == b for a, b in zip(keys[left_id], keys[right_id])):
            low, high = sorted((expected_labels[left_id], expected_labels[right_id]))
            expected_labels = {
                row_id: low if label == high else label
                for row_id, label in expected_labels.items()
            }
    components_df = label_components_by_keys(
        make_keyed_df(spark, keys), "lowest", "id", ["a", "b"]
    )
    assert dict(collect_sorted_rows(components_df, "id", "lowest")) == expected_labels


def test_itemsets_and_rules_match_brute_force_per_group(spark):
    rng = random.Random(5)
    attributes = ["Tyre Age", "Tyre", "Rain"]
    rows = [
        (rng.choice("pq"), rng.randint(1, 3), *rng.choices([None, "", "x", "x"], k=3))
        for _ in range(60)
    ]
    baskets_df = spark.createDataFrame(
        rows, "site string, copies int, `Tyre Age` string, Tyre string, Rain string"
    )
    itemsets_df = mine_frequent_itemsets(
        baskets_df, attributes, 0.05, weight="copies", by=["site"]
    )
    rules_df = mine_association_rules(itemsets_df, attributes, 0.25, by=["site"])

    expected_itemsets, expected_rules = [], []
    for site in "pq":
        site_baskets = [
            [
                f"{name}: {value}"
                for name, value in zip(attributes, values)
                if value is not None
            ]
            for row_site, weight, *values in rows
            if row_site == site
            for _ in range(weight)
        ]
        counts = brute_force.count_itemsets(site_baskets)
        for items, count in counts.items():
            if count * 20 < len(site_baskets):
                continue
            expected_itemsets.append((site, ", ".join(items), count, len(site_baskets)))
            for antecedent in (
                subset
                for n in range(1, len(items))
                for subset in combinations(items, n)
            ):
                consequent = tuple(item for item in items if item not in antecedent)
                if count * 4 >= counts[antecedent]:
                    expected_rules.append(
                        (
                            site,
                            ", ".join(antecedent),
                            ", ".join(consequent),
                            counts[consequent],
                        )
                    )

    rule_exprs = [item_text(attributes, side) for side in ("antecedent", "consequent")]
    actual_itemsets = collect_sorted_rows(
        itemsets_df, "site", item_text(attributes), "basket_count", "all_baskets"
    )
    assert actual_itemsets == sorted(expected_itemsets)
    assert collect_sorted_rows(
        rules_df, "site", *rule_exprs, "consequent_count"
    ) == sorted(expected_rules)
    assert any(", " in consequent for _, _, consequent, _ in expected_rules)


def test_kmeans_refines_initial_centroids_over_all_rows(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(centre, 1.5, (70, 2)) for centre in (0, 7, 14)])
    rows = [
        ("many", row_id, float(x), float(y)) for row_id, (x, y) in enumerate(points)
    ]
    rows += [("alike", row_id, float(row_id % 2), 0.0) for row_id in range(9)]
    df = spark.createDataFrame(rows, "site string, id int, x double, y double")
    clustered_df = kmeans(
        df, ["x", "y"], [3], by=["site"], row_id="id", label_by="y", seed=1, restarts=1
    )

    result = collect_sorted_rows(clustered_df, "site", "id", "cluster", "total_cost")
    labels = np.array([row[2] for row in result])
    assert {row[0] for row in result} == {"many"}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert result[0][3] == pytest.approx(distances.min(axis=1).sum())


def test_kmeans_finds_small_outlier_clusters_in_large_input(spark):
    speed_expr = (
        "CASE WHEN id < 3 THEN 30 WHEN id < 6 THEN 195 ELSE 100 + id % 2 END + id / 1e7"
    )
    df = spark.range(20_006).selectExpr("'all' AS site", "id", f"{speed_expr} AS speed")
    baseline_df, repartitioned_df = (
        kmeans(
            input_df,
            ["speed"],
            [3],
            by=["site"],
            row_id="id",
            label_by="speed",
            seed=42,
        )
        for input_df in (df, df.repartition(3))
    )
    assert baseline_df.first().total_cost == pytest.approx(20_000 * 0.5**2, rel=0.01)
    assert collect_sorted_rows(baseline_df, "id", "cluster") == collect_sorted_rows(
        repartitioned_df, "id", "cluster"
    )


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    centroids_expr = "array(array(0D), array(500D), array(900D)) AS _centres"
    bad_centroids_df = spark.sql(
        f"SELECT 'all' AS site, 1 AS _restart, 3 AS cluster_count, {centroids_expr}"
    )
    monkeypatch.setattr(
        "stintworks.operators.kmeans._seed", lambda *_: bad_centroids_df
    )
    df = spark.sql("SELECT 'all' AS site, explode(array(0, 1, 10, 11, 30, 31)) AS x")
    clustered_df = kmeans(df, ["x"], [3], by=["site"], row_id="x", label_by="x", seed=1)
    assert [row[1] for row in collect_sorted_rows(clustered_df, "x", "cluster")] == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("words", [1, 4096])
def test_bitmap_filter_preserves_rows_and_has_no_false_negatives_at_any_size(
    spark, words
):
    df = spark.range(1000).selectExpr("id", "nullif(id % 500, 0) AS key")
    candidates_df, unmatched_df = split_by_bitmap_filter(
        df, df.where("id < 50"), "key", words
    )
    assert sorted(
        row.id for row in candidates_df.union(unmatched_df).collect()
    ) == list(range(1000))
    assert unmatched_df.where("id % 500 < 50").isEmpty() and unmatched_df.count() > 300


def test_bins_have_equal_weight_and_skip_low_cardinality_columns(spark):
    df = spark.range(-40, 40).selectExpr(
        "id / 4 AS depth", "id % 2 AS side", "IF(id < -20, 3D, 1D) AS weight"
    )
    edges = compute_bin_edges(df, ["depth", "side"], "weight", bins=4, few_values=3)
    assert edges == {"depth": [-7.625, -5.125, 2.375]}
    binned_df = df.selectExpr(f"{bin_number('depth', edges['depth'])} AS bin", "weight")
    assert collect_sorted_rows(binned_df.groupBy("bin").sum("weight")) == [
        (n, 30) for n in range(4)
    ]
