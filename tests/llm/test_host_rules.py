"""Tests for rule metrics against reference counts, and host filtering against known rates."""

from collections import Counter

import numpy as np
import pytest

from draftlens.llm import queries
from draftlens.llm.host_rules import apply_host_rules, fit_priors
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import table, collect_sorted_tuples

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeat_indices) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_indices),
        failed,
    )


def test_edge_case_metrics_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\n \nx\nx \n \n<#>",
        "a b a b",
        generate_text(1, 50),
    ]
    half_repeated = " ".join(
        [generate_text(2, 15), generate_text(3, 30), generate_text(2, 15)]
    )
    docs = documents(
        spark, [*enumerate([*texts, half_repeated]), *make_edge_case_rows()]
    )
    result_df = apply_host_rules(with_conflicting_columns(docs))
    expected = Counter(
        reference_metrics(*row) for row in collect_sorted_tuples(docs, "doc_id", "text")
    )
    assert Counter(collect_sorted_tuples(result_df, *METRIC_COLUMNS)) == expected
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_drops_valid_pages_from_spam_host_but_not_small_sample_host(spark):
    host_stats = {f"fair{n}": (40, 4 + n % 3) for n in range(20)} | {
        "spam": (40, 36),
        "tiny": (3, 2),
    }
    rows = [
        {
            "doc_id": n,
            "source": host,
            "text": "too short" if n < n_failed else generate_text(n, 60),
        }
        for host, (size, n_failed) in host_stats.items()
        for n in range(size)
    ]
    valid_df = apply_host_rules(documents(spark, rows)).filter("NOT base_failed")
    results = {
        row.host: (row.kept, row.host_rates.too_short) for row in valid_df.collect()
    }
    assert [host for host, (is_kept, _) in results.items() if not is_kept] == ["spam"]
    assert results["fair0"][1] < results["tiny"][1] < 0.5 < results["spam"][1] < 0.9


def test_smoothed_rates_and_filter_decisions_match_reference(spark):
    sizes, failures = np.array([[30, 12, 2, 25, 8, 1, 16], [3, 10, 2, 5, 6, 0, 9]])
    rows = [
        {
            "doc_id": n,
            "source": str(host),
            "text": "too short" if n < n_failed else generate_text(n, 60),
        }
        for host, (size, n_failed) in enumerate(zip(sizes, failures))
        for n in range(size)
    ]
    mean = failures.sum() / sizes.sum()
    dof = len(sizes) - 1
    chi_square = (sizes * (failures / sizes - mean) ** 2).sum() / (mean * (1 - mean))
    correlation = (chi_square - dof) / ((sizes * (1 - sizes / sizes.sum())).sum() - dof)
    alpha, beta = np.array([mean, 1 - mean]) * (1 / correlation - 1)
    rates = (failures + alpha) / (sizes + alpha + beta)
    actual = apply_host_rules(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        host = int(row.host)
        assert row.host_rates.any_rule == pytest.approx(rates[host])
        assert row.kept == (row.doc_id >= failures[host] and rates[host] <= 0.5)


def test_fit_priors_recovers_host_rate_distribution(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    rows = [{"host_docs": n, "failures": {"rule": k}} for n, k in zip(sizes, failures)]
    hosts_df = table(spark, "host_docs long, failures struct<rule: long>", rows)
    assert fit_priors(hosts_df, ["rule"])["rule"] == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, [])).collect() == []


def test_query_matches_reference_metrics(spark, corpus_dir):
    texts = collect_sorted_tuples(
        read_corpus(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.host_rule_verdicts(spark, corpus_dir)
    assert collect_sorted_tuples(result_df, *METRIC_COLUMNS) == [
        reference_metrics(*row) for row in texts
    ]
    assert result_df.filter("kept = base_failed").isEmpty()
