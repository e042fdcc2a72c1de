"""Tests for the generic operators against brute-force results on multi-partition data."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc

from shortfall.operators.components import connected_components
from shortfall.operators.ordered import OrderedGroups
from shortfall.operators.ranking import with_global_row_number
from shortfall.operators.statistics import compute_exact_quantiles
from shortfall.runtime import create_small_df
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, place, value) rows where the null key and one hot key each account for about a third."""
    rng = random.Random(5)
    return [
        (
            rng.choice([None, "hot", f"key {rng.randrange(60)}"]),
            position,
            rng.choice([None, *range(-5, 40)]),
        )
        for position in range(900)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_partitions(spark, skewed_rows, keys):
    def get_group_rows(row, rows):
        return [other for other in rows if not keys or other[0] == row[0]]

    rows_with_totals = []
    for row in skewed_rows:
        preceding_values = [
            value
            for _, position, value in get_group_rows(row, skewed_rows)
            if position < row[1] and value is not None
        ]
        rows_with_totals.append(
            (*row, sum(preceding_values), max(preceding_values, default=None))
        )
    filtered_rows = [row for row in rows_with_totals if row[3] % 7 == 0]
    expected = {
        (
            *row,
            min(
                (
                    other[3]
                    for other in get_group_rows(row, filtered_rows)
                    if other[1] > row[1]
                ),
                default=None,
            ),
        )
        for row in filtered_rows
    }

    running_aggregates = (
        OrderedGroups.of(
            create_small_df(spark, skewed_rows, "key string, place int, value int"),
            keys,
            ["place"],
        )
        .preceding(sum={"total": "value"}, max={"peak": "value"})
        .where("total % 7 = 0")
        .following(min={"lowest_later": "total"})
    )
    actual = collect_sorted_tuples(
        running_aggregates.rows(),
        "key",
        "place",
        "value",
        "total",
        "peak",
        "lowest_later",
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_global_row_number_follows_sort_order_across_partitions(spark, skewed_rows):
    df = create_small_df(spark, skewed_rows, "key string, place int, value int")
    ranked = sorted(
        skewed_rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
    )
    positions = (
        with_global_row_number(df, [desc("value"), "place"], "position")
        .select("position", "place")
        .collect()
    )
    assert list(map(tuple, positions)) == [
        (position, row[1]) for position, row in enumerate(ranked, start=1)
    ]


def test_quantiles_are_exact(spark, skewed_rows):
    rows = [row for row in skewed_rows if row[2] is not None]
    probabilities = {"lowest": 0, "middle": 0.5, "high": 0.9, "highest": 1}
    actual = collect_sorted_tuples(
        compute_exact_quantiles(
            create_small_df(spark, rows, "key string, place int, value int"),
            ["key"],
            "value",
            probabilities,
        )
    )
    assert {row[0] for row in actual} == {row[0] for row in rows}
    for key, *stats in actual:
        values = [value for row_key, _, value in rows if row_key == key]
        assert stats == pytest.approx(
            [
                len(values),
                np.mean(values),
                *np.quantile(values, list(probabilities.values())),
            ]
        )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(10_000), 3_000)
    chain = nodes[:2_000]
    star = nodes[2_000:2_900]
    cycle = nodes[2_900:2_998]
    pair = nodes[2_998:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), (-1, -1), (None, chain[0])]
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, cycle, pair))
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
