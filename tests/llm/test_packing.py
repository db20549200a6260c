"""Packed sequences: complete, tight, and made of related documents."""

import json
import math
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext, cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import draftlens
from draftlens import workspace
from draftlens.llm import bm25, queries, tokens
from draftlens.llm.packing import (
    fill_windows_sequentially,
    fill_windows,
    pack_documents,
)
from draftlens.llm.tables import read_corpus
from draftlens.llm.words import Words
from draftlens.operators.grouped import ship_library
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def caching(path):
    return tokens.WordCachingTokenizer(Path(path).read_text(encoding="utf-8"))


def sequence_lengths(pieces, window):
    filled = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == filled[piece.sequence_id] and piece.length > 0
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= window and sorted(filled) == list(range(len(filled)))
    return list(filled.values())


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab'st1. é世—\n\t\x1c\x85\xa0 　" + " " * 4, max_size=30), max_size=8
    )
)
def test_remembered_words_give_the_ids_of_whole_texts(caching, encode, texts):
    ids, offsets = caching.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(encode, texts)
    )
    assert caching.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_every_latin_character_is_split_as_the_tokenizer_does(caching, encode):
    text = " ".join(
        f"{chr(code)}a{chr(code) * 2}1{chr(code)}'s" for code in range(0x300)
    )
    assert caching.encode(pa.array([text]))[0].tolist() == encode(text)


def test_words_that_share_a_slot_or_their_first_bytes_are_told_apart(
    path, encode, monkeypatch
):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    caching = tokens.WordCachingTokenizer(Path(path).read_text(encoding="utf-8"))
    words = [
        f"{'a' * n}{last} {'.' * n}{end}"
        for n in range(20)
        for last, end in ("b!", "c\0")
    ]
    for text in [" ".join(words), " ".join(reversed(words))] * 2:
        assert caching.encode(pa.array([text]))[0].tolist() == encode(text)


def test_a_vocabulary_whose_ids_are_not_its_ranks_is_merged_by_its_own_list(path):
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    settings["model"]["merges"][:50] = settings["model"]["merges"][49::-1]
    definition = json.dumps(settings)
    text = generate_text(1, 500)
    ids, _ = tokens.WordCachingTokenizer(definition).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(definition).encode(text).ids


def test_a_full_memory_changes_no_ids(path, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    caching = tokens.WordCachingTokenizer(Path(path).read_text(encoding="utf-8"))
    for text in (
        generate_text(1, 500),
        generate_text(2, 500),
        "a <|endoftext|> b",
        generate_text(1, 500),
    ):
        assert caching.encode(pa.array([text]))[0].tolist() == encode(text)


class ReferenceBM25:
    """BM25 over dictionaries, for texts by their ids. Of equal texts it finds the first."""

    def __init__(self, texts):
        plain = str.maketrans(
            string.ascii_uppercase + string.punctuation,
            string.ascii_lowercase + " " * len(string.punctuation),
        )
        self.counts = {
            n: Counter(split_words(text.translate(plain))) for n, text in texts.items()
        }
        self.lengths = {n: counts.total() for n, counts in self.counts.items()}
        self.mean_length = sum(self.lengths.values()) / len(texts)
        self.firsts = set(
            {text: n for n, text in sorted(texts.items(), reverse=True)}.values()
        )
        self.having = defaultdict(list)
        for n, counts in self.counts.items():
            for word in counts:
                self.having[word].append(n)
        hashes = Words(pa.array(list(self.having))).hashes().view(np.int64)
        self.hashes = dict(zip(self.having, hashes))

    def scores(self, seed, query_terms):
        shared = [word for word in self.counts[seed] if len(self.having[word]) > 1]
        shared.sort(key=lambda word: (len(self.having[word]), self.hashes[word]))
        scores = Counter()
        for word in shared[:query_terms]:
            frequency = len(self.having[word])
            rarity = math.log(
                1 + (len(self.counts) - frequency + 0.5) / (frequency + 0.5)
            )
            for n in self.firsts.intersection(self.having[word]):
                repeats = self.counts[n][word]
                relative = self.lengths[n] / self.mean_length
                scores[n] += (
                    rarity * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * relative))
                )
        del scores[seed]
        return scores


def reference_search(docs, query_terms, depth):
    """The search results of the distinct texts, each under its smallest id."""
    firsts = docs.groupBy(F.xxhash64("text").alias("key")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return firsts.join(bm25.find_similar_texts(docs, query_terms, depth), "key")


def collect_search_scores(docs, query_terms, depth):
    rows = reference_search(docs, query_terms, depth).collect()
    ids = {row.key: row.doc_id for row in rows}
    found = defaultdict(Counter)
    for row in rows:
        found[row.doc_id].update({ids[key]: score for key, score in row.neighbours})
    return found


def generate_zipf_texts(count):
    draw = np.random.default_rng(1)
    texts = [
        ", ".join(f"W{n}" for n in draw.zipf(1.3, draw.integers(1, 40)) % 200)
        for _ in range(count)
    ]
    return dict(enumerate([texts[0]] * 20 + texts))


@pytest.mark.parametrize("query_terms, common_terms", [(1000, 1000), (3, 30)])
def test_scores_follow_the_formula_with_statistics_of_the_whole_corpus(
    spark, monkeypatch, query_terms, common_terms
):
    monkeypatch.setattr(bm25, "_COMMON_TERMS", common_terms)
    monkeypatch.setattr(bm25, "_BLOCK_BYTES", 500)
    texts = generate_zipf_texts(150)
    plain = ReferenceBM25(texts)
    found = collect_search_scores(
        documents(spark, texts.items()).repartition(3), query_terms, None
    )
    for seed in plain.firsts:
        assert found[seed] == pytest.approx(plain.scores(seed, query_terms), rel=1e-5)


def test_each_of_very_many_terms_has_its_own_frequency(spark):
    text = " ".join(f"w{n}" for n in range(200_000))
    docs = documents(spark, [(1, f"{text} a"), (2, f"{text} b")])
    assert collect_search_scores(docs, 10**6, None)[1] == pytest.approx(
        {2: 200_000 * math.log(1.2)}
    )


def test_the_pruned_search_recalls_the_exact_neighbours(spark, data_root):
    docs = read_corpus(spark, str(data_root / "sf0.1"), "documents")
    texts = dict(collect_sorted_tuples(docs, "doc_id", "text"))
    plain = ReferenceBM25(texts)
    found = collect_search_scores(docs, 4, 12)
    wanted = recalled = 0
    for seed in (n for n in plain.firsts if n % 20 == 0):
        exact = plain.scores(seed, 4)
        best = [score for _, score in exact.most_common(10)]
        wanted += len(best)
        recalled += sum(exact[n] >= best[-1] for n, _ in found[seed].most_common(10))
    assert recalled >= 0.9 * wanted > 1000


def test_the_best_neighbour_is_found_though_it_leads_no_posting_list(spark):
    texts = ["cat dog", "cat dog elm"]
    texts += [f"{word} {word} {word}{n}" for word in ("cat", "dog") for n in range(20)]
    found = collect_search_scores(documents(spark, enumerate(texts)), 4, 12)[0]
    assert found.most_common(1)[0][0] == 1
    assert found[1] == pytest.approx(
        ReferenceBM25(dict(enumerate(texts))).scores(0, 4)[1]
    )


def test_the_best_neighbours_are_exact_over_several_passes_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(bm25, "_PASS_QUERIES", 80)
    monkeypatch.setattr(bm25, "_STEP_ENTRIES", 50)
    monkeypatch.setattr(bm25, "_BLOCK_BYTES", 500)
    texts = generate_zipf_texts(150)
    plain = ReferenceBM25(texts)
    found = collect_search_scores(documents(spark, texts.items()).repartition(3), 4, 5)
    for seed in plain.firsts:
        exact = plain.scores(seed, 4)
        best = [score for _, score in exact.most_common(5)]
        assert list(found[seed].values()) == pytest.approx(best, rel=1e-5)
        assert [exact[n] for n in found[seed]] == pytest.approx(best, rel=1e-5)


def test_a_query_is_answered_once_per_core_however_many_partitions(
    spark, monkeypatch, setting
):
    docs = documents(spark, generate_zipf_texts(600).items()).repartition(24)
    made = Counter()

    def counting(rows, function, schema, apply=type(docs).mapInArrow):
        result = apply(rows, function, schema)
        if function.__name__ == "score":
            made["answers"] += result.count()
        return result

    setting("spark.sql.shuffle.partitions", 24)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(type(docs), "mapInArrow", counting)
    bm25.find_similar_texts(docs)
    assert 0 < made["answers"] <= 2 * 600


@pytest.mark.parametrize("cores", [1, 70])
def test_skipped_lists_change_no_neighbour_and_no_tie(spark, monkeypatch, cores):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    monkeypatch.setattr(bm25, "_STEP_ENTRIES", 200)
    monkeypatch.setattr(bm25, "_BLOCK_BYTES", 150)
    draw = np.random.default_rng(3)
    texts = [
        " ".join([*(f"w{term}" for term in draw.zipf(1.5, 4) % 9), f"own{n}"])
        for n in range(800)
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    every = {
        key: hits[:5]
        for key, _, hits in bm25.find_similar_texts(docs, 4, None).collect()
    }
    assert {
        key: hits for key, _, hits in bm25.find_similar_texts(docs, 4, 5).collect()
    } == every
    assert len(every) == 800


def test_postings_of_very_many_texts_and_terms():
    postings = bm25.Postings.of(pa.array([f"all w{n} all" for n in range(70_000)]))
    assert postings.owner.tolist() == [*range(70_000)] * 2
    assert postings.impacts() == pytest.approx(np.repeat([4.4 / 3.2, 1], 70_000))


def test_a_window_takes_the_best_unused_neighbours_of_its_seed():
    texts = [
        "cat dog fox",
        "red blue",
        "cat ash elm",
        "cat dog",
        "elm oak",
        "blue green",
    ]
    pieces = fill_windows_sequentially(
        bm25.SmallIndex(pa.array(texts)), np.array([6, 4, 5, 3, 5, 4]), 10
    )
    assert list(pieces) == [
        *[(0, 0, 6), (3, 0, 3), (2, 0, 1)],
        *[(2, 1, 4), (4, 0, 5), (1, 0, 1)],
        *[(1, 1, 3), (5, 0, 4)],
    ]


def test_neighbours_are_the_best_unused_of_the_whole_corpus(spark):
    texts = generate_zipf_texts(40)
    seeds = reference_search(
        documents(spark, texts.items()).repartition(3), 4, None
    ).selectExpr(
        "doc_id AS row", "doc_id AS lot", "4 + doc_id % 5 AS left", "key", "neighbours"
    )
    plain = ReferenceBM25(texts)
    left = dict(collect_sorted_tuples(seeds, "row", "left"))
    rounds, remaining = fill_windows(seeds, 20, rounds=None)
    assert len(rounds) > 2
    for _, spans in (window for windows in rounds for window in windows.collect()):
        seed, *neighbours = spans = sorted(spans, key=lambda span: span.offset)
        scores = plain.scores(seed.row, 4)
        best = sorted((score for n, score in scores.items() if left[n]), reverse=True)
        taken = [scores[span.row] for span in neighbours]
        assert taken == pytest.approx(best[: len(taken)], rel=1e-5)
        assert sum(span.length for span in spans) == 20
        for span in spans:
            assert span.left == left[span.row]
            left[span.row] -= span.length
    assert dict(collect_sorted_tuples(remaining, "row", "left")) == {
        n: rest for n, rest in left.items() if rest
    }
    assert all(
        left[n] + sum(map(left.get, plain.scores(n, 4))) < 20 for n in left if left[n]
    )


def test_the_last_rounds_fill_the_same_windows_in_one_task_as_by_joins(spark):
    chain = "transform(array(1, 2), n -> struct(id + n AS key, float(30 - id - n) AS score))"
    seeds = spark.range(18).selectExpr(
        "id AS row",
        "id AS lot",
        "7 + id % 3 AS left",
        "id AS key",
        f"{chain} AS neighbours",
    )
    (quick, left), (joined, same_left) = (
        fill_windows(seeds, 20, n) for n in (None, 100)
    )

    def spans(rounds):
        return sorted(
            (lot, sorted(own)) for filled in rounds for lot, own in filled.collect()
        )

    assert len(joined) > len(quick)
    assert spans(quick) == spans(joined) and collect_sorted_tuples(
        left
    ) == collect_sorted_tuples(same_left)


def test_only_the_first_round_reads_the_lists_of_neighbours(spark, monkeypatch, capsys):
    chain = "transform(array(1, 2), n -> struct(id + n AS key, float(30 - id - n) AS score))"
    seeds = spark.range(9).selectExpr(
        "id AS row",
        "id AS lot",
        "7 + id % 3 AS left",
        "id AS key",
        f"{chain} AS neighbours",
    )
    seeds, plans = workspace.stored(seeds), []

    def explain_and_store(df, made, store=workspace._store, **options):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return store(df, made, **options)

    monkeypatch.setattr(workspace, "_store", explain_and_store)
    rounds, _ = fill_windows(seeds, 20, rounds=100)
    assert len(rounds) > 2 and sum("neighbours#" in plan for plan in plans) == 1


def test_partitions_do_not_change_the_sequences(spark, path, setting):
    docs = documents(spark, [(n, generate_text(n % 150, 40)) for n in range(200)])
    whole = collect_sorted_tuples(pack_documents(docs, path, 128, shard_windows=5))
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 7)
    assert (
        collect_sorted_tuples(
            pack_documents(docs.repartition(5), path, 128, shard_windows=5)
        )
        == whole
    )


def test_sequences_keep_to_one_topic(spark, path):
    draw = np.random.default_rng(2)
    topics = [
        [f"{word}{topic}x" for word in generate_text(topic, 60).split()]
        for topic in range(4)
    ]
    docs = documents(
        spark, [(n, " ".join(draw.choice(topics[n % 4], 20))) for n in range(400)]
    )
    mixed = (
        pack_documents(docs, path)
        .groupBy("sequence_id")
        .agg(F.count_distinct(F.col("doc_id") % 4))
    )
    counts = Counter(count for _, count in mixed.collect())
    assert counts[1] >= counts.total() - 3 > 30


@pytest.mark.parametrize("shard_windows", [256, 3])
def test_every_id_of_odd_rows_is_packed_once(spark, path, encode, shard_windows):
    rows = [(n, generate_text(n, 5 * n)) for n in range(60)] + [
        (99, generate_text(99, 30))
    ] * 100
    docs = documents(spark, [*rows, *make_edge_case_rows()])
    pieces = pack_documents(
        with_conflicting_columns(docs), path, 128, shard_windows=shard_windows
    ).collect()
    expected, packed = Counter(), Counter()
    for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text"):
        ids = [*encode(text), 0]
        expected.update((doc_id, len(ids), at, token) for at, token in enumerate(ids))
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        packed.update(
            (piece.doc_id, piece.doc_tokens, *own)
            for own in enumerate(ids, piece.start)
        )
    assert packed == expected
    assert sum(length < 128 for length in sequence_lengths(pieces, 128)) <= 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_words(spark, path, rows):
    pieces = collect_sorted_tuples(
        pack_documents(documents(spark, rows), path), "doc_id", "ids"
    )
    assert pieces == [(doc_id, bytes(4)) for doc_id, _ in rows]


def test_the_query_covers_every_document_with_little_padding(spark, corpus_dir, encode):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    by_document = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        by_document[piece.doc_id].append(piece)
    for doc_id, text in collect_sorted_tuples(
        read_corpus(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids, at = np.array([*encode(text), 0], "<u4"), 0
        for piece in by_document[doc_id]:
            checksum = zlib.crc32(ids[at : at + piece.length])
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                at,
                checksum,
                len(ids),
            )
            at += piece.length
        assert at == len(ids)
    assert np.mean(sequence_lengths(pieces, 1024)) > 1020


def test_packing_works_once_the_library_travels_inside_the_tasks(
    spark, path, encode, request
):
    ship_library()
    request.addfinalizer(lambda: cloudpickle.unregister_pickle_by_value(draftlens))
    texts = generate_zipf_texts(40)
    pieces = pack_documents(documents(spark, texts.items()), path, 128).collect()
    assert sum(sequence_lengths(pieces, 128)) == sum(
        len(encode(t)) + 1 for t in texts.values()
    )
