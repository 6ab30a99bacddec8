"""Compare operators with brute-force results on both the default and hot-key code paths."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from houselights.operators import reach
from houselights.operators.centrality import membership_rank
from houselights.operators.components import find_connected_components
from houselights.operators.joins import skew_safe_join
from houselights.operators.ordering import accumulate
from houselights.operators.reach import distinct_reach
from tests.compare import assert_rows, make_bigint_df, collect_rows


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def generate_random_pairs(seed, count, n_left, n_right):
    rng = Random(seed)
    return sorted(
        {(rng.randrange(n_left), rng.randrange(n_right)) for _ in range(count)}
    )


def test_skew_safe_join_matches_across_integer_types_but_not_null_keys(spark):
    df = make_bigint_df(spark, [(1,), (0,), (None,)], "key").select(
        F.col("key").cast("int")
    )
    lookup_df = make_bigint_df(spark, [(1, 10), (None, 20)], "key", "value")
    assert_rows(
        skew_safe_join(df, lookup_df, "key"), [(1, 10), (0, None), (None, None)]
    )
    assert_rows(skew_safe_join(df, lookup_df, "key", "left_anti"), [(0,), (None,)])


KEY_CLAIM_CASES = {
    "one long chain": [(n, key) for n in range(70) for key in (n, n + 1)],
    "a chain sent twice": [(n, key) for n in range(26) for key in (n // 2, n // 2 + 1)],
    "one hot key": [(n, key) for n in range(60) for key in (-1, n // 2)],
    "one huge claimant": [
        (1, 89),
        *((5, n) for n in range(90)),
        *((n, n) for n in range(6, 90)),
    ],
    "random": generate_random_pairs(4, 160, 70, 90),
}


def test_finds_connected_components_in_chains_and_hubs(spark):
    path = Random(5).sample(range(-150, 150), 300)
    chain = [
        (node, link) for index, node in enumerate(path) for link in (index, index + 1)
    ]
    hub = [(2**40 + offset, 1000) for offset in range(100)]
    others = [(500, 2000), (501, 2000), (502, 3000), (503, None), (504, None)]
    expected = [(node, -150, 300) for node in path] + [
        (node, 2**40, 100) for node, _ in hub
    ]
    actual = find_connected_components(
        make_bigint_df(spark, chain + hub + others, "node", "link"), "node", "link"
    )
    assert_rows(actual, [*expected, (500, 500, 2), (501, 500, 2)])


@pytest.mark.parametrize("size", [2000, 4000])
def test_distinct_reach_avoids_join_explosion_on_hot_groups(spark, monkeypatch, size):
    join_row_counts = []
    original_meetings = reach._meetings

    def spy_meetings(hosts, members):
        join_row_counts.append(hosts.join(members, "group").count())
        return original_meetings(hosts, members)

    monkeypatch.setattr(reach, "_meetings", spy_meetings)
    group_expr = (
        f"explode(array(-1, -2, id div 40, {size} + id % {size // 40})) AS group"
    )
    bookings = spark.range(size).selectExpr("id", group_expr)
    actual = distinct_reach(
        bookings.toDF("host", "group"), bookings.toDF("member", "group")
    )
    assert_rows(actual, [(host, size) for host in range(size)])
    assert sum(join_row_counts) == (2 * 40 + 2) * size


def test_membership_rank_matches_linear_system_solution(spark):
    star = [(node, 100 + leaf) for leaf in range(40, 70) for node in (39, leaf)]
    memberships = generate_random_pairs(9, 90, 35, 25) + star + [(70, 999)]
    incidence = np.zeros((71, 1000))
    incidence[tuple(zip(*memberships))] = 1
    weights = incidence @ incidence.T
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(71) - 0.85 * weights / np.maximum(degrees, 1), np.full(71, 0.15)
    )

    actual = membership_rank(
        make_bigint_df(spark, memberships, "who", "where"), "who", "where"
    )
    expected = {node: scores[node] for node in np.flatnonzero(degrees).tolist()}
    assert dict(collect_rows(actual)) == pytest.approx(expected, rel=1e-3)


def test_distinct_reach_counts_large_group_once_across_hosts(spark, monkeypatch):
    join_row_counts = []
    original_meetings = reach._meetings

    def spy_meetings(hosts, members):
        join_row_counts.append(hosts.join(members, "group").count())
        return original_meetings(hosts, members)

    monkeypatch.setattr(reach, "_meetings", spy_meetings)
    monkeypatch.setattr(reach, "MEMBERS_PER_PART", 50)
    members_by_group = {1: range(400), 2: range(350, 500), 3: range(495, 505)}
    members = [
        (member, group) for group, ids in members_by_group.items() for member in ids
    ]
    hosts = [*[(host, 1) for host in range(6)], (0, 2), (0, 3), (1, 3), (6, 3)]
    actual = distinct_reach(
        make_bigint_df(spark, hosts, "host", "group"),
        make_bigint_df(spark, members, "member", "group"),
    )
    assert_rows(actual, enumerate([505, 410, 400, 400, 400, 400, 10]))
    assert sum(join_row_counts) == 400 + 150 + 3 * 10
