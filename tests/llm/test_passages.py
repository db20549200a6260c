"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from draftlens.llm import queries
from draftlens.llm.passages import remove_repeated_passages
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


def brute_force_passage_dedup(docs, width):
    seen, results = set(), {}
    rows = collect_sorted_tuples(docs, "doc_id", "text")
    for doc_id, text in dict.fromkeys(rows):
        words, removed = split_words(text), set()
        for pos in range(len(words) - width + 1):
            window = " ".join(words[pos : pos + width])
            if window in seen:
                removed.update(range(pos, pos + width))
            seen.add(window)
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = doc_id, cleaned_text, len(removed)
    return Counter(results[row] for row in rows)


def count_cleaned_rows(cleaned):
    rows = collect_sorted_tuples(cleaned, "doc_id", "text", "removed_words")
    return Counter(
        (doc_id, " ".join(split_words(text)), count) for doc_id, text, count in rows
    )


def test_removes_only_repeats_of_at_least_fifty_words(spark):
    long = generate_text(1, 50)
    short = generate_text(2, 49)
    rewrapped = long.replace(" ", "\n\t", 7)
    rows = [
        (1, f"a {long} b {short} c"),
        (2, f"é🙂 {rewrapped}\nd {short} e"),
        (3, None),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_tuples(
        cleaned, "doc_id", "text", "removed_words", "removed_spans"
    ) == [
        (*rows[0], 0, []),
        (2, f"é🙂 \nd {short} e", 50, [(3, 3 + len(rewrapped))]),
        (3, None, 0, []),
    ]


@pytest.mark.parametrize("width, block_rows", [(12, 2048), (12, 5), (7, 40), (1, 2048)])
def test_removes_all_overlapping_repeats(spark, width, block_rows):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    docs = documents(spark, [*rows, (100, "c " * 90), (101, "d e f " * 30), rows[5]])
    cleaned = remove_repeated_passages(docs, width, block_rows)
    assert count_cleaned_rows(cleaned) == brute_force_passage_dedup(docs, width)


def test_handles_frequent_passage_and_edge_case_rows(spark):
    passage = generate_text(0, 120).split()
    parts = [" ".join(passage[n % 40 : 55 + n % 67]) for n in range(150)]
    rows = [
        (n, f"{generate_text(n + 1, 30)} {part} {generate_text(n + 500, 30)}")
        for n, part in enumerate(parts)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, rows[0][1]), *make_edge_case_rows()])
    )
    cleaned = remove_repeated_passages(docs, block_rows=16)
    assert cleaned.columns == [*docs.columns, "removed_words", "removed_spans"]
    assert count_cleaned_rows(cleaned) == brute_force_passage_dedup(docs, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_passage_dedup(
        read_corpus(spark, corpus_dir, "documents"), 50
    )
    assert (
        count_cleaned_rows(queries.texts_without_repeats(spark, corpus_dir)) == expected
    )
