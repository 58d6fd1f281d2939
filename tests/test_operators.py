"""Test ranking, statistics, imputation, interval and graph operators against plain Python."""

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.operators import graph, impute, ranking
from reelmart.operators.intervals import attach_covering_period
from reelmart.operators.key_sets import count_rows_and_keys, exclude_existing_keys
from reelmart.operators.statistics import group_medians
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small test data stays in multiple partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_first_and_last_per_key_keep_entire_row(spark):
    df = create_df(
        spark, "key int, id int, value string", [(1, 2, "later"), (1, 1, None)]
    )
    assert collect_sorted_rows(ranking.first_per_key(df, ["key"], "id")) == [
        (1, 1, None)
    ]
    assert collect_sorted_rows(ranking.last_per_key(df, ["key"], "id")) == [
        (1, 2, "later")
    ]


def test_null_keys_are_not_deduplicated(spark):
    df = create_df(spark, "id int, key int", [(1, None), (2, None), (4, 7), (3, 7)])
    deduplicated_df = ranking.deduplicate_with_counts(df, ["key"], "id")
    assert collect_sorted_rows(deduplicated_df) == [
        (1, None, 1),
        (2, None, 1),
        (3, 7, 2),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = ranking.top_n_per_group(
        spark.range(99).selectExpr("id", "id % 2 g"), ["g"], ["id"], 2, "n"
    )
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[-1]
    assert collect_sorted_rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 5, hash(id) % 9) AS score")
    expected = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    numbered_df = ranking.add_global_row_number(df, [F.desc("score"), "id"], "n")
    assert collect_sorted_rows(numbered_df, "n", "id", "score") == [
        (n, *r) for n, r in enumerate(expected, 1)
    ]

    grouped_df = ranking.add_group_row_number(df, ["score"], ["id"], "n")
    window_df = df.selectExpr("*", "row_number() OVER (PARTITION BY score ORDER BY id)")
    assert collect_sorted_rows(grouped_df) == collect_sorted_rows(window_df)


def test_surrogate_keys_start_after_max_id_regardless_of_row_order(spark):
    rows = [(1, None), (2, 40), (3, None), (4, 40)]
    for ordered_rows in (rows, rows[::-1]):
        incoming_df = create_df(spark, "arrival int, id bigint", ordered_rows)
        keyed_df = ranking.assign_surrogate_keys(
            incoming_df, "id", ["arrival"], stored=spark.range(51)
        )
        assert collect_sorted_rows(keyed_df) == [(1, 51), (2, 40), (3, 52), (4, 40)]


def test_counts_distinct_keys_across_full_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 1, 63, 63, 64, 2**63 - 1]
    df = create_df(spark, "id bigint, part string", [(key, "a") for key in ids])
    assert (
        count_rows_and_keys(df, ["id"])
        == count_rows_and_keys(df, ["id", "part"])
        == (11, 9)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_excludes_existing_keys_at_bitmap_word_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 2**63 - 1]
    incoming_df = create_df(spark, "id bigint", [(key,) for key in [None, *ids]])
    for existing_ids, new_ids in ((ids[::2], ids[1::2]), (ids[1::2], ids[::2])):
        existing_df = create_df(spark, "id bigint", [(key,) for key in existing_ids])
        new_df = exclude_existing_keys(incoming_df, existing_df, ["id"])
        assert collect_sorted_rows(new_df) == [(key,) for key in [None, *new_ids]]


@pytest.mark.parametrize("max_sorted", [10_000, 3])
def test_group_medians_are_exact_regardless_of_sort_threshold(spark, max_sorted):
    rng = Random(0)
    unit = Decimal("0.000001")
    groups = {
        "odd": [rng.randrange(-(10**9), 10**9) * unit for _ in range(301)],
        "long tail": [int(rng.paretovariate(0.3)) % 10**17 * unit for _ in range(300)],
        "two camps": [
            (n + offset) * unit for n in range(50) for offset in (0, 10**17 + 1)
        ],
        "ties": [Decimal(1)] * 100 + [Decimal(n) for n in range(2, 102)],
        "single": [Decimal(7)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows += [("no values", None), (None, Decimal(1))]
    df = create_df(spark, "name string, value decimal(18,6)", rows)
    medians = dict(group_medians(df, "value", ["name"], max_sorted).collect())
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_mode_breaks_ties_by_smallest_value_and_is_none_for_all_null_column(spark):
    rows = [("\U0001f3ac", True, None), ("\uff5e", False, None), {}, {}]
    modes = impute.compute_modes(
        create_df(spark, "a string, b boolean, c int", rows), ["a", "b", "c"]
    )
    assert modes == {"a": "\uff5e", "b": False, "c": None}


def test_median_imputation_truncates_integers_and_rounds_decimals_half_up(spark):
    rows = [
        (1, 119, -2, Decimal("0.000001")),
        (2, 120, -1, Decimal("0.000002")),
        {"id": 3},
    ]
    df = create_df(spark, "id int, up int, down int, fine decimal(18,6)", rows)
    imputed_df = impute.FillRules(median=("up", "down", "fine")).apply(df)
    assert imputed_df.dtypes == df.dtypes
    assert collect_sorted_rows(imputed_df) == [
        *rows[:2],
        (3, 119, -1, Decimal("0.000002")),
    ]


def test_placeholder_is_kept_when_column_has_no_valid_values(spark):
    df = create_df(spark, "a string, b string", [("?", "?"), ("?", None), ("x", None)])
    replaced_df = impute.replace_placeholder_with_mode(df, ["a", "b"], "?")
    assert collect_sorted_rows(replaced_df) == [("x", "?")] * 3


def test_standardization_prefers_earlier_column_then_earlier_row(spark):
    rows = [
        (1, "?", 1, "A", 2),
        (3, "A", 3, "?", 4),
        (2, "A", 5, "B", 6),
        (4, "?", 7, "B", 8),
    ]
    df = create_df(spark, "id int, n1 string, v1 int, n2 string, v2 int", rows)
    standardized_df = impute.standardize_to_first_seen(
        df, {"n1": "v1", "n2": "v2"}, "id", exempt="?"
    )
    assert collect_sorted_rows(standardized_df, "id", "v1", "v2") == [
        (1, 1, 5),
        (2, 5, 6),
        (3, 5, 4),
        (4, 7, 6),
    ]


@pytest.mark.parametrize("span", [1, 64, 700_000])
def test_covering_periods_match_brute_force_range_join(spark, span):
    rng = Random(span)

    def random_date():
        return date(1969, 12, 1) + timedelta(rng.randint(-span, span))

    def random_key_and_dates(count):
        key = rng.choice([1, 1, 1, 2, rng.randint(3, 40), None])
        return key, *(
            None if rng.random() < 0.1 else random_date() for _ in range(count)
        )

    periods = [(period_id, *random_key_and_dates(2)) for period_id in range(200)]
    rows = [(row_id, *random_key_and_dates(1)) for row_id in range(300)]
    boundaries = [(key, bound) for _, key, *bounds in periods for bound in bounds]
    rows += [
        (row_id, *boundary)
        for row_id, boundary in enumerate(boundaries, start=len(rows))
    ]

    def brute_force_match(key, day):
        covering_ids = [
            period_id
            for period_id, period_key, start, end in periods
            if None not in (key, day, start)
            and period_key == key
            and start <= day <= (end or date.max)
        ]
        return len(covering_ids), min(covering_ids, default=None)

    joined_df = attach_covering_period(
        create_df(spark, "id int, owner int, seen date", rows),
        create_df(spark, "period int, owner int, since date, until date", periods),
        key="owner",
        day="seen",
        start="since",
        end="until",
        preference=F.col("period"),
    )
    expected = [(row_id, *brute_force_match(key, day)) for row_id, key, day in rows]
    assert collect_sorted_rows(joined_df, "id", "covering", "chosen") == expected


def compute_bfs_distances(memberships, origin):
    """Compute reference hop distances from the origin using breadth-first search."""
    groups_by_node = defaultdict(set)
    nodes_by_group = defaultdict(set)
    for node, group in memberships:
        groups_by_node[node].add(group)
        nodes_by_group[group].add(node)
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in {
            n for group in groups_by_node[node] for n in nodes_by_group[group]
        } - set(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_of_long_chain_clique_and_isolated_nodes(spark):
    rng = Random(0)
    chain = [(node + step, node) for node in range(400) for step in (0, 1)]
    clique = [(node, 1000) for node in range(1000, 1200)]
    random_links = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(200)
    ]
    memberships = [*chain, *clique, *random_links, (-5, 9999), (-5, 9999)]
    root_by_node = {}
    for node, _ in sorted(memberships):
        if node not in root_by_node:
            root_by_node.update(
                dict.fromkeys(compute_bfs_distances(memberships, node), node)
            )
    sizes = Counter(root_by_node.values())

    components_df = graph.connected_components(
        create_df(spark, "n bigint, g bigint", memberships), "n", "g"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )


def test_hop_distances_use_shortest_path_in_cycle(spark):
    cycle = [((node + step) % 13, node) for node in range(13) for step in (0, 1)]
    memberships = [*cycle, (50, 3), (98, 99), (99, 99)]
    memberships_df = create_df(spark, "n bigint, g bigint", memberships)
    distances_df = graph.hop_distances(
        memberships_df, "n", "g", origins=memberships_df.filter("n = 0")
    )
    assert dict(distances_df.collect()) == compute_bfs_distances(memberships, 0)
