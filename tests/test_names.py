"""Tests for alias resolution, fuzzy name matching and connected components."""

import itertools
import random

from draftlens.operators.components import connected_components
from draftlens.operators.spelling import find_pairs_within_one_edit
from draftlens.plans import players
from draftlens.sources.schemas import TABLE_SCHEMAS
from tests.support import table, collect_sorted_tuples


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_finds_all_pairs_within_one_edit(spark):
    texts = [
        "".join(letters)
        for n in range(4)
        for letters in itertools.product("aé🏈", repeat=n)
    ]
    left = table(spark, "a string", [{"a": text} for text in [*texts, "a", None]])
    distances = ((a, b, edit_distance(a, b)) for a in texts for b in texts)
    assert collect_sorted_tuples(
        find_pairs_within_one_edit(left, left.toDF("b"))
    ) == sorted(p for p in distances if p[2] < 2)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(0).sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 140)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (201, 202),
        (202, 203),
        (203, 201),
        (300, 300),
    ]
    df = table(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges * 2])
    nodes_by_root = {0: range(1, 60), 100: [*range(101, 140), 199], 201: [202, 203]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert collect_sorted_tuples(connected_components(df), "node", "root") == expected


def test_earliest_alias_applies_once_after_periods_are_removed(spark):
    alias_rows = [
        (2, "AB Cole", "Wrong"),
        (1, "AB Cole", "Abe Cole"),
        (3, "Abe Cole", "Chained"),
    ]
    aliases = spark.createDataFrame(alias_rows, TABLE_SCHEMAS["name_aliases"])
    names = ["A.B. Cole", "Abe Cole", "Q.T. Marsh", "R.J. Fenn", None]
    drafted = table(spark, "player string", [{"player": name} for name in names])
    expected_names = ["Abe Cole", "Chained", "QT Marsh", "RJ Fenn", None]
    assert collect_sorted_tuples(players.apply_aliases(drafted, aliases)) == list(
        zip(names, expected_names)
    )

    outcome_rows = enumerate(
        ["Abe Cole", "AB Cole", "QT Marsh", "QT Marsh", "R.J. Fenn", None]
    )
    outcomes = spark.createDataFrame(
        list(outcome_rows), "rank int, full_player_name string"
    )
    assert collect_sorted_tuples(players.join_outcomes(drafted, aliases, outcomes)) == [
        ("A.B. Cole", 0),
        ("Q.T. Marsh", 2),
        ("Q.T. Marsh", 3),
    ]
