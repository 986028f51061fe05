"""Tests for the generic operators against brute-force results on random data with a skewed key."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from tests.brute_force import compute_hop_distances
from tests.support import assert_same_rows, timestamp_at, day, collect_sorted_rows
from touchpoint.operators import graph
from touchpoint.operators.asof import asof_join
from touchpoint.operators.day_spans import compute_daily_totals
from touchpoint.operators.funnel import steps_taken
from touchpoint.operators.graph import connected_components, propagate_nearest_labels
from touchpoint.operators.markov import removal_losses
from touchpoint.operators.median import exact_median
from touchpoint.operators.sessions import sessionize


@pytest.fixture
def dice():
    return random.Random(7)


def generate_timed_rows(dice, num_rows: int, num_values: int) -> list[tuple]:
    """Generate (key, time, value) rows. About a third have key 0; times often tie or are 30 min apart."""
    return [
        (
            dice.choice([0, dice.randint(1, 40), dice.randint(1, 40)]),
            timestamp_at(
                6,
                minutes=10 * dice.randint(-60, 60),
                microseconds=dice.choice([0, 0, 1]),
            ),
            dice.randrange(num_values),
        )
        for _ in range(num_rows)
    ]


def group_by_key(rows: list[tuple]) -> dict[int, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


def make_timed_df(spark, rows):
    return spark.createDataFrame(rows, "key int, time timestamp_ntz, value int")


def test_sessionize(spark, dice):
    rows = generate_timed_rows(dice, 600, 1)
    expected = []
    for key, events in group_by_key(rows).items():
        sessions = []
        for time, _ in events:
            if not sessions or time - sessions[-1][-1] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(time)
        expected += [
            (key, n, s[0], s[-1], len(s)) for n, s in enumerate(sessions, start=1)
        ]
    result_df = sessionize(
        make_timed_df(spark, rows), ["key"], "time", 1800, {"events": count("*")}
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join(spark, dice, direction):
    left_rows = generate_timed_rows(dice, 300, 5)
    right_rows = generate_timed_rows(dice, 300, 3)
    right_by_key = group_by_key(right_rows)

    def find_nearest(key, time):
        if direction == "backward":
            return max(
                (row for row in right_by_key[key] if row[0] <= time),
                default=(None, None),
            )
        return min(
            (row for row in right_by_key[key] if row[0] >= time), default=(None, None)
        )

    result_df = asof_join(
        make_timed_df(spark, [*left_rows, (0, None, 0)]),
        make_timed_df(spark, [*right_rows, (0, None, 9)]),
        ["key"],
        "time",
        direction,
        spread_by="value",
        values=["value"],
    )
    expected = [(key, time, *find_nearest(key, time)) for key, time, _ in left_rows] + [
        (0, None, None, None)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "key", "time", "mark.time", "mark.value"),
        expected,
    )


def test_funnel(spark, dice):
    rows = generate_timed_rows(dice, 700, 4) + [
        (99, timestamp_at(0), step) for step in range(4)
    ]
    expected = []
    for key, events in group_by_key(rows).items():
        completed_steps = 0
        for _, step in events:
            completed_steps += step == completed_steps
        expected.append((key, completed_steps))
    assert len({completed_steps for _, completed_steps in expected}) > 3
    assert (
        collect_sorted_rows(
            steps_taken(make_timed_df(spark, rows), ["key"], "time", "value", 4)
        )
        == expected
    )


def test_median(spark, dice):
    rows = [
        (key, (value - 20) * 10 ** (key % 5))
        for key, _, value in generate_timed_rows(dice, 500, 40)
    ]
    df = spark.createDataFrame([*rows, (0, None)], "key int, value bigint")
    expected = [
        (key, statistics.median(v for (v,) in group))
        for key, group in group_by_key(rows).items()
    ]
    assert collect_sorted_rows(exact_median(df, ["key"], "value", "median")) == expected


def test_daily_totals_fill_gaps_between_spans(spark):
    spans = [
        ("a", day(0), day(1), 5),
        ("a", day(1), day(1), 2),
        ("a", day(3), day(3), 1),
    ]
    spans_df = spark.createDataFrame(
        spans, "key string, day date, last date, amount int"
    )
    totals_df = compute_daily_totals(
        spans_df, ["key"], "day", total=(col("amount"), col("last"))
    )
    assert collect_sorted_rows(totals_df) == [
        ("a", day(n), total) for n, total in enumerate([5, 7, 0, 1])
    ]


@pytest.fixture
def memberships(dice) -> list[tuple[str, str]]:
    """Return (member, link) edges: a shuffled chain, a high-degree link and member, and random pairs."""
    chain = dice.sample([f"c{n}" for n in range(70)], 70)
    edges = [(member, f"l{a}") for a, b in pairwise(chain) for member in (a, b)]
    edges += [(f"f{n}", "farm") for n in range(80)] + [
        ("f7", f"r{n}") for n in range(40)
    ]
    edges += [
        (f"m{dice.randrange(60)}", f"r{dice.randrange(35, 100)}") for _ in range(80)
    ]
    return sorted(set(edges))


def test_connected_components(spark, memberships):
    component_ids = {
        member: min(compute_hop_distances(memberships, member))
        for member, _ in memberships
    }
    result_df = connected_components(
        spark.createDataFrame(memberships, "member string, link string")
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def brute_force_nearest_labels(memberships, labels) -> list[tuple]:
    results = []
    for member in sorted({member for member, _ in memberships} - set(labels)):
        distances = compute_hop_distances(memberships, member)
        if candidates := [
            (hops, labels[other])
            for other, hops in distances.items()
            if other in labels
        ]:
            results.append((member, *reversed(min(candidates))))
    return results


def make_labelled_df(spark, memberships, labels):
    rows = [(member, link, labels.get(member)) for member, link in memberships]
    return spark.createDataFrame(rows, "member string, link string, label string")


def test_nearest_labels_propagate_along_long_chains(spark, memberships):
    labels = {"c1": "z", "c2": "🎮", "c3": "\N{FULLWIDTH TILDE}", "m3": "b", "m4": "a"}
    expected = brute_force_nearest_labels(memberships, labels)
    assert max(hops for _, _, hops in expected) > 10
    assert (
        collect_sorted_rows(
            propagate_nearest_labels(make_labelled_df(spark, memberships, labels))
        )
        == expected
    )


@pytest.mark.parametrize("members_per_link", [2, 3])
def test_long_chain_converges_in_far_fewer_iterations_than_hops(
    spark, monkeypatch, members_per_link
):
    memberships = [
        (f"a{n + offset}", f"a-{n}")
        for n in range(400)
        for offset in range(members_per_link)
    ]
    labels = {"a0": "y", "a400": "x"}
    calls = []
    original_bridged = graph._bridged
    monkeypatch.setattr(
        graph, "_bridged", lambda *args: calls.append(1) or original_bridged(*args)
    )
    result_df = propagate_nearest_labels(make_labelled_df(spark, memberships, labels))
    assert collect_sorted_rows(result_df) == brute_force_nearest_labels(
        memberships, labels
    )
    assert len(calls) < 40


def win_chance(transitions: list[tuple], removed_state: str | None = None) -> float:
    """Solve for the Markov chain's conversion probability; paths into ``removed_state`` never convert."""
    states = list({state for state, *_ in transitions})
    coefficients = np.zeros((len(states), len(states)))
    conversions = np.zeros(len(states))
    for state, next_state, num_transitions, num_conversions in transitions:
        row = states.index(state)
        coefficients[row, row] += num_transitions
        conversions[row] += num_conversions
        if next_state not in (None, removed_state):
            coefficients[row, states.index(next_state)] -= num_transitions
    return float(np.linalg.solve(coefficients, conversions)[states.index(None)])


@pytest.mark.parametrize("block_states", [100, 1])
def test_removal_losses(spark, block_states):
    chains = {
        "loops": [
            *[(None, "a", 60, 0), (None, "", 90, 0), ("a", "a", 1, 0), ("a", "", 3, 0)],
            *[("a", None, 60, 20), ("", "a", 2, 0), ("", "s", 9, 0), ("", None, 82, 5)],
            ("s", None, 9, 0),
        ],
        "single": [(None, "a", 4, 0), ("a", None, 4, 1)],
    }
    expected = [
        (name, state, win_chance(chain), win_chance(chain) - win_chance(chain, state))
        for name, chain in chains.items()
        for state in {state for state, *_ in chain} - {None}
    ]
    transitions_df = spark.createDataFrame(
        [(name, *transition) for name, chain in chains.items() for transition in chain],
        "chain string, state string, next string, steps bigint, wins bigint",
    )
    assert_same_rows(
        collect_sorted_rows(removal_losses(transitions_df, block_states)), expected
    )
