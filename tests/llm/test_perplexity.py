"""Tests for sharded Kneser-Ney against a reference model, and the filter on held-out labels."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from draftlens import workspace
from draftlens.llm import kneser_ney, queries
from draftlens.llm.lexicon import (
    BEGIN,
    END,
    FIRST_SHAPE,
    FIRST_WORD,
    MAX_VOCAB_SIZE,
    Lexicon,
)
from draftlens.llm.perplexity import PerplexityFilter
from draftlens.llm.tables import read_corpus, read_trusted_ids
from draftlens.llm.words import Words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import table, collect_sorted_tuples


def tokenize(lexicon, text):
    return (BEGIN, *lexicon.grams(pa.array([text]), 2)[0][1].tolist())


def fit_reference_model(sentences, order):
    ngrams = Counter(
        tokens[pos : pos + n]
        for tokens in sentences
        for n in range(2, order + 1)
        for pos in range(len(tokens) - n + 1)
    )
    counts = Counter(ngram[1:] for ngram in ngrams)
    counts.update(
        {
            ngram: c
            for ngram, c in ngrams.items()
            if len(ngram) == order or ngram[0] == BEGIN
        }
    )
    counts_by_context = defaultdict(dict)
    counts_of_counts = defaultdict(Counter)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts_of_counts[len(ngram)][count] += 1

    def probability(context, token):
        backoff_prob = (
            probability(context[1:], token) if context else 1 / MAX_VOCAB_SIZE
        )
        if not (successors := counts_by_context.get(context)):
            return backoff_prob
        discount = (0, *kneser_ney.discounts(counts_of_counts[len(context) + 1]))
        backoff_mass = sum(discount[min(count, 3)] for count in successors.values())
        token_count = successors.get(token, 0)
        return (
            token_count - discount[min(token_count, 3)] + backoff_mass * backoff_prob
        ) / sum(successors.values())

    return probability, list(counts_by_context[()])


def test_discounts_match_hand_computed_values():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2)
    )
    assert kneser_ney.discounts({1: 5, 2: 1}) == (0.5, 1, 1.5)


def test_rare_words_are_tokenized_by_shape():
    lexicon = Lexicon(pd.Index(Words(pa.array(["the"])).hashes()), 0.0)
    begin, known, lower_a, lower_b, upper, end = tokenize(
        lexicon, " the\ncat horse CAT!!"
    )
    assert (begin, known, end) == (
        BEGIN,
        FIRST_WORD,
        END,
    ) and lower_a == lower_b != upper


def test_large_vocabulary_retains_low_resource_language(spark):
    large_vocab_text = " ".join(f"w{n}" for n in range(70_000))
    # Both the low-resource language and the gibberish are synthetic test data.
    valid_text = "kalo miren tusa norip"
    gibberish = "qzxv jjkw pfft xkqd"
    model = kneser_ney.train(
        documents(spark, enumerate([large_vocab_text] * 3 + [valid_text] * 2))
    )
    docs = documents(spark, enumerate([valid_text, gibberish, large_vocab_text]))
    scores = collect_sorted_tuples(
        kneser_ney.log_perplexities(docs.selectExpr("doc_id AS key", "text"), model)
    )
    valid_score, gibberish_score, large_vocab_score = (score for _, score, _ in scores)
    assert max(valid_score, large_vocab_score) < gibberish_score - 1
    assert len(model.lexicon.words) == 70_004


@pytest.mark.parametrize("order, lanes", [(2, 70), (3, 2), (4, 1)])
def test_sharded_model_matches_reference_probabilities(spark, order, lanes):
    rng = np.random.default_rng(order)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.4, size % 60)) for size in range(300)]
    model = kneser_ney.train(
        documents(spark, enumerate(texts[:240])), order, shard_rows=300
    )
    sentences = [tokenize(model.lexicon, text) for text in texts]
    probability, seen_tokens = fit_reference_model(sentences[:240], order)

    context = sentences[50][3 : 2 + order]
    unseen_mass = (MAX_VOCAB_SIZE - len(seen_tokens)) * probability(
        context, MAX_VOCAB_SIZE - 1
    )
    assert sum(
        probability(context, token) for token in seen_tokens
    ) + unseen_mass == pytest.approx(1)

    def log_perplexity(tokens):
        return -np.mean(
            [
                math.log(
                    probability(tokens[max(0, pos - order + 1) : pos], tokens[pos])
                )
                + model.lexicon.rare_log_share
                * (FIRST_SHAPE <= tokens[pos] < FIRST_WORD)
                for pos in range(1, len(tokens))
            ]
        )

    keyed = documents(spark, enumerate(texts[200:])).selectExpr("doc_id AS key", "text")
    with_duplicates = keyed.union(keyed.where("key < 30")).repartition(3)
    uneven_replicas = [
        1 + shard * (lanes - 1) // (model.shards - 1) for shard in range(model.shards)
    ]
    scores = collect_sorted_tuples(
        kneser_ney.log_perplexities(with_duplicates, model, uneven_replicas)
    )
    assert model.shards > 1
    expected = [log_perplexity(tokens) for tokens in sentences[200:]]
    assert [score for _, score, _ in scores] == pytest.approx(expected, rel=1e-5)
    assert [n_tokens for *_, n_tokens in scores] == [
        len(tokens) - 1 for tokens in sentences[200:]
    ]


def test_peak_training_storage_per_word_is_bounded(spark, monkeypatch, tmp_path):
    rng, stored_bytes = np.random.default_rng(5), []
    texts = [
        " ".join(f"w{n}" for n in rng.integers(1000, size=500)) for _ in range(200)
    ]

    def store_and_measure(df, created, store=workspace._store, **options):
        result = store(df, created, **options)
        stored_bytes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
        return result

    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(workspace, "_store", store_and_measure)
    kneser_ney.train(documents(spark, enumerate(texts)))
    assert 0 < max(stored_bytes) < 12 * 200 * 500


def test_scores_are_independent_of_pass_and_shard_counts(spark):
    docs = documents(
        spark, ((n, generate_text(n, 100).replace(" ", " ka ")) for n in range(40))
    )
    keyed = docs.selectExpr("doc_id AS key", "text")
    training_docs = docs.where("doc_id < 30")
    unsharded = kneser_ney.train(training_docs)
    sharded = kneser_ney.train(training_docs, shard_rows=1000)
    assert unsharded.shards == 1 and sharded.reach[FIRST_WORD] >= 6
    expected = collect_sorted_tuples(kneser_ney.log_perplexities(keyed, unsharded))
    actual = collect_sorted_tuples(
        kneser_ney.log_perplexities(keyed.union(keyed), sharded, passes=3)
    )
    assert len(expected) == 40 and np.allclose(actual, expected, rtol=1e-12, atol=0)


def test_shards_emit_rows_per_batch_not_per_text(spark, monkeypatch):
    docs = documents(spark, ((n, generate_text(n, 100)) for n in range(300))).coalesce(
        2
    )
    row_counts = []

    def apply_and_count(groups, func, schema, original=PandasCogroupedOps.applyInArrow):
        result = original(groups, func, schema)
        row_counts.append(result.count())
        return result

    model = kneser_ney.train(docs, shard_rows=1000)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_and_count)
    scores = kneser_ney.log_perplexities(
        docs.selectExpr("doc_id AS key", "text"), model
    )
    assert model.shards > 20 and scores.count() == 300
    assert 0 < sum(row_counts) <= 2 * model.shards


def test_training_texts_are_deduplicated_in_one_shuffle(
    spark, monkeypatch, setting, capsys
):
    docs = documents(spark, [(n, generate_text(n % 30, 20)) for n in range(90)] * 2)
    trusted = docs.where("doc_id >= 30 AND doc_id % 30 < 20")
    training_rows = []

    def explain_and_train(texts, order, train=kneser_ney.train):
        texts.select("text").explain("formatted")
        training_rows.extend(collect_sorted_tuples(texts, "text"))
        return train(texts, order)

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(kneser_ney, "train", explain_and_train)
    PerplexityFilter().judge(docs, trusted)
    sampled = trusted.where(f"pmod(xxhash64(text), {2**40}) < {3 * 2**38}")
    assert (
        training_rows == collect_sorted_tuples(sampled.select("text").distinct()) != []
    )
    assert len(re.findall(r"\) Exchange\nInput.*text#", capsys.readouterr().out)) == 1


def test_counts_are_exact_for_large_token_ids_and_totals():
    max_id = 2**32 - 1
    tokens = np.array(
        [
            [max_id, max_id, 1, max_id],
            [1, max_id, max_id, max_id],
            [max_id, max_id, 1, max_id],
        ],
        np.uint32,
    ).T
    summed = kneser_ney._sum_ngram_counts(tokens, np.array([2**40, 1, 2]))
    ngrams, counts = kneser_ney._unpack_counts(
        kneser_ney._pack_counts(*summed, np.arange(2)), 4
    )
    assert ngrams.T.tolist() == [
        [1, max_id, max_id, max_id],
        [max_id, max_id, 1, max_id],
    ]
    assert counts.tolist() == [1, 2**40 + 2]


@pytest.mark.parametrize(
    "trusted_ids", [[*range(60), 3, None, -5], []], ids=["some", "none"]
)
def test_returns_one_result_per_edge_case_row(spark, trusted_ids):
    docs = documents(
        spark,
        [*((n, generate_text(n, 200)) for n in range(80)), *make_edge_case_rows()],
    )
    trusted = table(
        spark, "doc_id long", [{"doc_id": doc_id} for doc_id in trusted_ids]
    )
    scored = PerplexityFilter().judge(with_conflicting_columns(docs), trusted).collect()
    expected = Counter(
        (row.doc_id, not split_words(row.text)) for row in docs.collect()
    )
    assert Counter((row.doc_id, row.perplexity is None) for row in scored) == expected
    assert not any(row.kept for row in scored if row.perplexity is None)
    assert all(
        row.kept for row in scored if row.doc_id in [*range(80), 9006, 9020, 9021]
    )


def test_keeps_short_text_with_one_outlier_word(spark):
    garbled_text = " ".join(
        f"{word.upper()}$$$" for word in generate_text(101, 150).split()
    )
    rows = [
        *((n, generate_text(n, 200)) for n in range(80)),
        (100, "ka 192.0.2.10"),
        (101, garbled_text),
    ]
    docs = documents(spark, rows)
    scored = PerplexityFilter().judge(docs, docs.where("doc_id < 80"))
    short, garbled = scored.where("doc_id >= 100").orderBy("doc_id").collect()
    assert short.lenient_perplexity == pytest.approx(
        short.perplexity * math.exp(-20 / 3)
    )
    assert short.perplexity > short.limit and short.kept and not garbled.kept


def test_rejects_garbled_text_in_languages_with_few_or_no_trusted_documents(spark):
    rows = [{"doc_id": n, "text": generate_text(n, 200)} for n in range(80)]
    garbled_ids = set()
    for first_id, lang, n_garbled in [
        (100, "aa", 4),
        (200, "bb", 24),
        (300, None, 8),
        (400, "cc", 8),
    ]:
        for n in range(first_id, first_id + 40):
            text = generate_text(n, 200)
            if n < first_id + n_garbled:
                # Simulate corrupted text.
                text = " ".join(f"{word.upper()}$$$" for word in text.split())
                garbled_ids.add(n)
            rows.append({"doc_id": n, "text": text, "lang": lang})
    docs = documents(spark, rows)
    scored = PerplexityFilter().judge(docs, docs.where("doc_id < 80 OR doc_id >= 434"))
    assert {row.doc_id for row in scored.collect() if not row.kept} == garbled_ids
    calibrated = dict(collect_sorted_tuples(scored, "lang", "calibrated"))
    assert calibrated["en"] and not any(calibrated[lang] for lang in ("aa", "bb", None))


def test_hot_bigram_gets_more_shard_replicas_without_changing_scores(spark):
    texts = [f"{generate_text(n, 100)} ka lo" for n in range(60)]
    model = kneser_ney.train(documents(spark, enumerate(texts)), shard_rows=500)
    skewed_docs = documents(
        spark, enumerate([*texts, *["ka lo " * 300] * 30])
    ).repartition(8)
    keyed = skewed_docs.selectExpr("doc_id AS key", "text")
    replicas = kneser_ney.estimate_shard_replicas(keyed, model, 1.0, lane_grams=1500)
    assert max(replicas) >= 6 and sorted(replicas)[-3] == 1
    actual, expected = (
        collect_sorted_tuples(kneser_ney.log_perplexities(keyed, model, n))
        for n in (replicas, None)
    )
    assert np.allclose(actual, expected)


def test_thresholds_and_filter_decisions_match_reference(spark):
    languages = ["en", "en", "en", "fr", None]
    texts = [
        f"{generate_text(n, 60 + n)} {'X$ ' * (n // 100) * (n % 50)}"
        for n in range(200)
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": languages[n % 5]}
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, rows)
    scored = PerplexityFilter(margin=1.1).judge(
        docs, docs.where("doc_id < 100 AND lang > ''")
    )
    sample_keys = dict(
        collect_sorted_tuples(
            docs.selectExpr("doc_id", f"pmod(xxhash64(text), {2**40}) / {2**40}")
        )
    )
    scores_by_lang = defaultdict(list)
    held_out = defaultdict(list)
    for row in scored.collect():
        score, is_trusted = (
            round(math.log(row.perplexity), 3),
            row.doc_id < 100 and row.lang,
        )
        scores_by_lang[row.lang].append(
            None if is_trusted and sample_keys[row.doc_id] < 0.75 else score
        )
        if is_trusted and sample_keys[row.doc_id] >= 0.75:
            held_out[row.lang].append(score)
    median = np.median(np.concatenate(list(held_out.values())))
    excess = np.concatenate(
        [scores - np.quantile(scores, 0.2) for scores in held_out.values()]
    )

    def compute_threshold(lang):
        baseline = np.quantile(
            [median if score is None else score for score in scores_by_lang[lang]], 0.2
        )
        scores = held_out.get(lang, [])
        upper = np.quantile(scores, 0.99) if scores else baseline
        prior = min(baseline, upper) + np.quantile(excess, 0.99)
        return 1.1 * math.exp((len(scores) * upper + 5 * prior) / (len(scores) + 5))

    for row in scored.collect():
        assert row.limit == pytest.approx(compute_threshold(row.lang))
        adjusted_perplexity = row.perplexity * math.exp(
            -20 / (len(split_words(texts[row.doc_id])) + 1)
        )
        assert row.kept == (adjusted_perplexity <= compute_threshold(row.lang))
    assert 10 < scored.where("NOT kept").count() < 100


def test_perplexity_threshold_is_inclusive(spark, monkeypatch):
    def fake_log_perplexities(texts, *_):
        return texts.selectExpr(
            "key", "2 + doc_id * 1e-9 AS log_perplexity", "5L AS tokens"
        )

    monkeypatch.setattr(kneser_ney, "log_perplexities", fake_log_perplexities)
    docs = documents(spark, enumerate("ab"))
    scored = PerplexityFilter(margin=1.0, allowance=0.0).judge(docs, docs.limit(0))
    assert collect_sorted_tuples(scored, "doc_id", "kept") == [(0, True), (1, False)]


def test_training_fraction_respects_max_training_bytes():
    assert PerplexityFilter().training_share(1 << 20) == 0.75
    assert PerplexityFilter().training_share(1 << 30) == 0.75
    assert (
        PerplexityFilter(max_training_bytes=16 << 20).training_share(1 << 30) == 1 / 64
    )
    assert PerplexityFilter(max_training_bytes=1 << 30).training_share(1 << 30) == 0.75


def test_empty_table_returns_no_rows(spark):
    docs = documents(spark, [])
    assert PerplexityFilter().judge(docs, docs).collect() == []


def test_predicts_held_out_labels(spark, corpus_dir):
    docs, labels = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    trusted = read_trusted_ids(spark, corpus_dir).where("doc_id % 3 != 0")
    scored = (
        PerplexityFilter()
        .judge(docs, trusted)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
    )
    keep_rates_df = (
        scored.selectExpr("quality", "int(kept) AS kept").groupBy("quality").avg("kept")
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.4


def test_query_sets_per_language_thresholds(spark, corpus_dir):
    scored = queries.perplexity_verdicts(spark, corpus_dir)
    assert scored.count() == read_corpus(spark, corpus_dir, "documents").count()
    thresholds = set(collect_sorted_tuples(scored, "lang", "limit"))
    assert (
        len(thresholds)
        == len(dict(thresholds))
        == len({threshold for _, threshold in thresholds})
        > 1
    )
