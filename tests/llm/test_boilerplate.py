"""Tests for removing boilerplate lines that repeat across a host's pages."""

import random
from collections import Counter

from draftlens.llm import queries
from draftlens.llm.boilerplate import drop_boilerplate
from draftlens.llm.definitions import TEXTS_WITHOUT_BOILERPLATE_SQL
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import (
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def test_line_frequency_is_computed_per_host(spark):
    small_host_rows = [
        {"doc_id": n, "source": "small", "text": f" Menu\r\nown {n}\n\nMenu"}
        for n in range(3)
    ]
    large_host_rows = [
        {"doc_id": 10 + n, "text": "Menu" if n < 3 else f"page {n}"} for n in range(6)
    ]
    cleaned_df = drop_boilerplate(
        documents(spark, small_host_rows + large_host_rows), max_ratio=0.5
    )
    rows = collect_sorted_tuples(cleaned_df, "doc_id", "text", "dropped_lines")
    assert rows[:4] == [
        (0, "own 0\n", 2),
        (1, "own 1\n", 2),
        (2, "own 2\n", 2),
        (10, "Menu", 0),
    ]


def test_line_is_counted_once_per_page(spark):
    docs = documents(spark, [(1, "again\nagain\nagain"), (2, "again"), (3, "other")])
    assert collect_sorted_tuples(drop_boilerplate(docs), "dropped_lines") == [(0,)] * 3


def test_long_boilerplate_only_pages_become_empty(spark):
    text = "\n".join(f"line {n}" for n in range(20_000))
    docs = documents(spark, [(1, text), (2, text), (3, f"{text}\nown")])
    actual = collect_sorted_tuples(drop_boilerplate(docs), "text", "dropped_lines")
    assert actual == [("", 20_000), ("", 20_000), ("own", 20_000)]


def test_edge_cases_match_reference_sql_and_preserve_extra_columns(spark):
    null_host_rows = [
        {"doc_id": n, "source": None, "text": f"Footer\n{n}"} for n in range(3)
    ]
    docs = documents(
        spark, make_edge_case_rows() + null_host_rows + [(7, "thrice")] * 3
    )
    cleaned_df = drop_boilerplate(with_conflicting_columns(docs))
    assert cleaned_df.columns == [
        *with_conflicting_columns(docs).columns,
        "dropped_lines",
    ]
    assert set(collect_sorted_tuples(cleaned_df, "site", "lines")) == {("mine", "mine")}
    expected = run_duckdb_query(TEXTS_WITHOUT_BOILERPLATE_SQL, documents=docs)
    assert_same_rows(cleaned_df.select(expected.column_names), expected)


def test_random_pages_match_python_reference(spark):
    rng = random.Random(5)
    line_pool = ["", " ", "Menu", " Menu\r", *(f"line {n}" for n in range(12))]
    rows = [
        {
            "doc_id": n,
            "source": rng.choice(["big", "big", "big", "small", None]),
            "text": "\n".join(rng.choices(line_pool, k=rng.randint(1, 7))),
        }
        for n in range(80)
    ]

    def compute_expected(row):
        pages = [
            other["text"].split("\n")
            for other in rows
            if other["source"] == row["source"]
        ]
        doc_freq = Counter(
            line for page in pages for line in set(map(str.strip, page)) - {""}
        )
        boilerplate = {
            line for line, n in doc_freq.items() if n >= 3 and n > 0.25 * len(pages)
        }
        lines = row["text"].split("\n")
        content_lines = [line for line in lines if line.strip() not in boilerplate]
        return row["doc_id"], "\n".join(content_lines), len(lines) - len(content_lines)

    cleaned_df = drop_boilerplate(documents(spark, rows), max_ratio=0.25)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "dropped_lines") == list(
        map(compute_expected, rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir, "documents")
    cleaned_df = queries.texts_without_boilerplate(spark, corpus_dir)
    assert_same_rows(
        cleaned_df, run_duckdb_query(TEXTS_WITHOUT_BOILERPLATE_SQL, documents=docs)
    )
    assert not cleaned_df.filter("dropped_lines > 0").isEmpty()
