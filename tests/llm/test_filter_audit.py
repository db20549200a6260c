"""Tests for the filter audit against a reference that applies filters row by row in every order."""

from collections import Counter
from itertools import permutations
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draftlens.llm import queries, tries
from draftlens.llm.definitions import FILTER_INTERACTIONS_SQL
from draftlens.llm.filter_audit import (
    audit_filters,
    compute_failure_masks,
    standard_filters,
)
from draftlens.llm.frames import NULL_ID_SENTINEL
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import (
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SHORT_TEXTS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"ab" * 20]), max_size=5
).map(b"".join)


def failed_filters(row, rows):
    def sort_key(other):
        return NULL_ID_SENTINEL if other.doc_id is None else other.doc_id

    text = row.text or ""
    words = split_words(row.text)
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            (other.text or "") == text and sort_key(other) < sort_key(row)
            for other in rows
        ),
    }
    return {filter_id for filter_id, failed in failure_flags.items() if failed}


def reference_audit(rows, quality_ids, toxic_ids):
    row_failures = [(row, failed_filters(row, rows)) for row in rows]
    result = []
    for lang in {row.lang or "" for row in rows}:
        lang_docs = [
            (row.doc_id, failed)
            for row, failed in row_failures
            if (row.lang or "") == lang
        ]
        steps, total_removed = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = lang_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                redundant = sum(filter_id in failed for _, failed in lang_docs) - len(
                    removed
                )
                exclusive = sum(failed == {filter_id} for _, failed in lang_docs)
                label_counts = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        lang,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *label_counts,
                    )
                )
                total_removed[filter_id] += len(removed)
        result += [(*row, total_removed[row[1][row[2] - 1]]) for row in steps]
    return sorted(result)


@settings(deadline=None, database=None)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_common_prefix_length_matches_stdlib(left, right):
    assert tries.common_prefix_length(left, right, 0, 1000) == len(
        commonprefix([left, right])
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(SHORT_TEXTS, st.integers(0, 9)), max_size=30))
def test_trie_flags_duplicates_except_lowest_id(entries):
    trie = tries.RadixTrie()
    for text, doc_id in entries:
        trie.insert(text, (doc_id, 0))
    expected = {
        (
            text,
            (doc_id, 0),
            any(other == text and other_id < doc_id for other, other_id in entries),
        )
        for text, doc_id in entries
    }
    assert sorted(trie.traverse()) == sorted(expected)


@pytest.mark.parametrize("max_ranges", [1000, 3])
def test_duplicates_and_long_common_prefixes_do_not_skew_tries(
    spark, monkeypatch, max_ranges
):
    monkeypatch.setattr(tries, "_MAX_RANGES", max_ranges)
    texts = [generate_text(1, 100)] * 900
    texts += [f"{generate_text(2, 400)} {n}" for n in range(300)] * 2
    texts += [f"{generate_text(3, 90)} {n}" for n in range(900)] + [None, ""]
    docs = documents(spark, enumerate(texts)).repartition(3)
    routed_rows = tries.route_to_tries(docs, 20, 200_000).collect()
    rows_per_trie = Counter(row.trie for row in routed_rows)
    assert len(rows_per_trie) >= 7 and max(rows_per_trie.values()) < len(texts) / 4
    assert sum(row.text == texts[0].encode() for row in routed_rows) < 30
    duplicate_ids = [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            tries.find_exact_duplicates(docs, 200_000), "id"
        )
    ]
    assert duplicate_ids == [*range(1, 900), *range(1200, 1500), 2401]


def test_failure_masks_at_filter_thresholds(spark):
    words = [f"w{n}" for n in range(200)]
    cases = {
        " ".join(words): 0b0000,
        "\n " + "\t".join(words[1:]) + " ": 0b0001,
        " ".join(words[:100] * 2): 0b0000,
        " ".join(words[:100] * 2 + ["w0"]): 0b0010,
        "ABC" + "🙂" * 97: 0b0001,
        "ABC" + "É" * 96: 0b0101,
        "a|b": 0b1001,
    }
    masks_df = compute_failure_masks(
        documents(spark, enumerate(cases)), list(standard_filters().values())
    )
    assert collect_sorted_tuples(masks_df, "doc_id", "mask") == list(
        enumerate(cases.values())
    )


def test_edge_cases_match_reference_for_every_filter_order(spark):
    texts = [generate_text(n, 150 + 10 * n) for n in range(12)]
    texts += [
        texts[9],
        texts[0],
        texts[10].upper(),
        f"{texts[11]} #",
        "la " * 300,
        "LA $ " * 9,
    ] * 2
    rows = [
        {"doc_id": 50 - n, "text": text, "lang": ["en", "fr", "", None][n % 4]}
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, [*rows, *make_edge_case_rows()])
    labels = [
        {"doc_id": n, "quality": n % 2, "toxic": n % 3}
        for n in [*range(28, 48), 9021, 7]
    ]
    labels += [
        {"doc_id": 30, "quality": 1},
        {"doc_id": 31, "quality": 1},
        {"quality": 1},
    ]
    quality_ids, toxic_ids = (
        {label.get("doc_id") for label in labels if label.get(name) == 1} - {None}
        for name in ("quality", "toxic")
    )
    audit_df = audit_filters(
        with_conflicting_columns(docs),
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
    )
    assert collect_sorted_tuples(audit_df) == reference_audit(
        docs.collect(), quality_ids, toxic_ids
    )


def test_supports_custom_filters(spark):
    docs = documents(spark, enumerate(["a", "bb", "bb", "a"]))
    labels = table(spark, LABELS_SCHEMA, [])
    audit_df = audit_filters(
        docs, labels, {"L": F.length("text") > 1}, "X", part="source"
    )
    assert collect_sorted_tuples(
        audit_df, "part", "filter_order", "step", "kept", "removed", "shapley"
    ) == [
        ("site", "LX", 1, 2, 2, 3),
        ("site", "LX", 2, 1, 1, 3),
        ("site", "XL", 1, 2, 2, 3),
        ("site", "XL", 2, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(docs, labels, duplicates="A")


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(documents(spark, []), table(spark, LABELS_SCHEMA, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    tables = {
        name: read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    }
    expected = run_duckdb_query(FILTER_INTERACTIONS_SQL, **tables)
    assert_same_rows(queries.filter_interactions(spark, corpus_dir), expected)
