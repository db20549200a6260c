"""Document quality rules, aggregated into a host-level filter with empirical Bayes smoothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.words import split_words
from draftlens.operators.joins import null_safe_join
from draftlens.workspace import stored

# A document that fails any of these is rejected regardless of its host.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
# Too noisy to reject a single document, but frequent failures indicate a low-quality host.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}
ANY_RULE = "any_rule"

# Sorting makes equal trigrams adjacent. Each matching pair covers three words from both starts.
_REPEAT_WORDS_SQL = """
if(size(windows) < 2, 0, size(array_distinct(flatten(transform(
    filter(sequence(1, size(windows) - 1), i ->
        windows[i].c = windows[i - 1].c AND windows[i].b = windows[i - 1].b
        AND windows[i].a = windows[i - 1].a),
    i -> concat(sequence(windows[i].at, windows[i].at + 2),
                sequence(windows[i - 1].at, windows[i - 1].at + 2)))))))
"""


class BetaPrior(NamedTuple):
    """A beta distribution parameterised by mean and strength (alpha + beta)."""

    mean: float
    strength: float


def apply_host_rules(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = HOST_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Evaluate each document against the base rules and its host's failure rate.

    Returns one row per input row: ``doc_id``, ``host``, the :func:`compute_text_metrics` columns,
    ``base_failed``, ``failed_rules``, the :func:`evaluate_hosts` columns, and ``kept``, which is
    true if both the document and its host pass. ``rules`` are SQL conditions on the metrics.

    A null or empty text has no words and fails. Duplicate rows are all counted. Null hosts are
    grouped as one host, and a host exactly at the threshold is kept. A long text is held in full by
    one task. Other columns are not read, and empty input returns no rows.
    """
    rules = {**BASE_RULES, **rules}
    failed_rules = [
        F.when(F.expr(condition), F.lit(name)) for name, condition in rules.items()
    ]
    flagged_df = stored(compute_text_metrics(docs, host_col)).withColumns(
        {
            "base_failed": F.expr(" OR ".join(BASE_RULES.values())),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )
    hosts_df = stored(evaluate_hosts(flagged_df, list(rules), max_failure_rate))
    joined_df = null_safe_join(flagged_df, hosts_df, ["host"], "left")
    return joined_df.withColumn("kept", F.expr("host_kept AND NOT base_failed"))


def compute_text_metrics(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Compute metrics over each row's full text, without a shuffle.

    ``word_chars`` counts the code points in the ``n_words`` words, and ``n_symbols`` counts the
    characters from ``#*$%&|<>``. Of the ``n_lines`` non-blank lines, ``n_dup_lines`` duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by a repeated trigram.
    """
    text = F.coalesce("text", F.lit(""))
    tokenised_df = docs.select(
        "doc_id",
        F.col(host_col).alias("host"),
        split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    count = F.greatest(F.size("words") - 2, F.lit(1))
    shifted = [
        F.slice("words", start, count).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("at"))
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEAT_WORDS_SQL),
        "n_lines": F.size("lines"),
    }
    return tokenised_df.withColumn("windows", trigrams).select(
        "doc_id",
        "host",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )


def evaluate_hosts(
    flagged_df: DataFrame, rules: Sequence[str], max_failure_rate: float
) -> DataFrame:
    """Return ``host_docs``, smoothed per-rule ``host_rates`` and ``host_kept`` for each ``host``.

    Each rate is the posterior mean under a beta prior fitted to all hosts, so a small host is not
    rejected over a few chance failures. A host is rejected if its rate of failing at least one rule
    exceeds both ``max_failure_rate`` and the corpus-wide rate.
    """
    checks = {rule: F.array_contains("failed_rules", rule) for rule in rules}
    checks[ANY_RULE] = F.size("failed_rules") > 0
    failures = F.struct(
        *(F.count_if(check).alias(rule) for rule, check in checks.items())
    )
    hosts_df = stored(
        flagged_df.groupBy("host").agg(
            F.count("*").alias("host_docs"), failures.alias("failures")
        )
    )
    priors = fit_priors(hosts_df, list(checks))

    def estimate_rate(rule: str) -> Column:
        mean, strength = priors[rule]
        excess_failures = F.col("failures")[rule] - F.col("host_docs") * mean
        return mean + excess_failures / (F.col("host_docs") + strength)

    threshold = max(max_failure_rate, priors[ANY_RULE].mean) + 1e-12
    rates = F.struct(*(estimate_rate(rule).alias(rule) for rule in checks))
    return hosts_df.select(
        "host",
        "host_docs",
        rates.alias("host_rates"),
        (estimate_rate(ANY_RULE) <= threshold).alias("host_kept"),
    )


def fit_priors(
    hosts_df: DataFrame, rules: Sequence[str], max_strength: float = 1000
) -> dict[str, BetaPrior]:
    """Fit a beta-binomial to each rule's ``failures`` by the method of moments (Kleinman, 1973).

    The strength is clamped between 1 and ``max_strength``. It reaches the maximum when hosts vary
    no more than expected by chance.
    """
    n_docs = F.col("host_docs").cast("double")
    failure_counts = [F.col("failures")[rule].cast("double") for rule in rules]
    n_hosts, total_docs, sum_squares, *rule_moments = hosts_df.agg(
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_docs * n_docs),
        *(
            F.struct(F.sum(count), F.sum(count * count / n_docs))
            for count in failure_counts
        ),
    ).first()

    def fit_prior(n_failures: float, weighted_squares: float) -> BetaPrior:
        mean = n_failures / total_docs if n_hosts else 0.0
        denominator = (
            total_docs - sum_squares / total_docs - (n_hosts - 1) if n_hosts else 0.0
        )
        if denominator < 1e-6 or mean in (0, 1):
            return BetaPrior(mean, max_strength)
        chi_squared = (weighted_squares - mean * n_failures) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / denominator
        return BetaPrior(
            mean, 1 / min(max(correlation, 1 / (1 + max_strength)), 0.5) - 1
        )

    return {rule: fit_prior(*moments) for rule, moments in zip(rules, rule_moments)}
