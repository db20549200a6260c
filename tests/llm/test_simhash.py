"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from draftlens.llm import queries, simhash
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import (
    connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    smallest,
    with_conflicting_columns,
    split_words,
)
from tests.support import table, collect_sorted_tuples


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_groups(docs):
    ids, texts = zip(*collect_sorted_tuples(docs, "doc_id", "text"))
    fingerprints = [fingerprint(text) for text in texts]
    nodes = range(len(ids))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = connected_components(nodes, edges)
    return [
        (ids[n], fingerprints[n], smallest(ids[member] for member in groups[n]))
        for n in nodes
    ]


def generate_near_duplicates(count):
    words = generate_text(1, 300).split()
    rng = random.Random(1)
    for n in range(count):
        words[rng.randrange(300)] = f"Edit{n}"
        yield n, " ".join(words)


@pytest.mark.parametrize("key_bytes", [1, 2, 3, 4])
def test_chain_keys_cover_all_differences_within_hamming_distance(key_bytes):
    bit_counts = [counts for counts in np.ndindex(*[5] * 8) if sum(counts) <= 5]
    segments = (2 ** np.array(bit_counts) - 1).astype(np.uint8)
    matched = np.zeros(len(bit_counts), bool)
    for start, mask in simhash.chain_keys(4, key_bytes):
        candidates = np.flatnonzero(segments.view(np.int64).ravel() & mask == 0)
        rotated = np.roll(segments[candidates], -start, axis=1).view(np.uint64).ravel()
        matched[candidates[simhash.within_distance(rotated, 4)]] = True
    assert matched.tolist() == [sum(counts) <= 4 for counts in bit_counts]


@pytest.mark.parametrize("key_bytes, block_rows", [(1, 2048), (2, 16), (4, 16)])
def test_groups_are_independent_of_key_and_block_size(spark, key_bytes, block_rows):
    rng, keys = random.Random(2), set()
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        keys |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), 4))
            for _ in range(120)
        }
    keys = sorted(keys)
    rows = [{"id": n, "key": key - (key >> 63 << 64)} for n, key in enumerate(keys)]
    links = simhash.find_hamming_links(
        table(spark, "id long, key long", rows), 4, key_bytes, block_rows
    )
    nodes = range(len(keys))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (keys[a] ^ keys[b]).bit_count() <= 4
    ]
    assert connected_components(
        nodes, collect_sorted_tuples(links, "id", "root_id")
    ) == connected_components(nodes, edges)


def test_groups_near_duplicates_and_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *generate_near_duplicates(40),
            (50, "TWO\twords"),
            (51, "É"),
            (52, "é"),
            *make_edge_case_rows(),
        ],
    )
    groups = collect_sorted_tuples(
        simhash.group_near_duplicates(with_conflicting_columns(docs))
    )
    unsigned = [(doc_id, key % 2**64, root) for doc_id, key, root in groups]
    assert Counter(unsigned) == Counter(brute_force_simhash_groups(docs))
    assert (9002, 0, 9000) in groups


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_text(1, 80)),
        (2, generate_text(1, 80).upper().replace("É", "é")),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    ids = [doc_id for doc_id, in collect_sorted_tuples(deduplicated, "doc_id")]
    assert ids == [2, 9000, 9003, 9004, 9005, 9006, 9020, 9021, 9021, None]


def test_empty_table_returns_no_rows(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_simhash_groups(read_corpus(spark, corpus_dir, "documents"))
    expected_hex = [(doc_id, f"{key:016x}", root) for doc_id, key, root in expected]
    assert (
        collect_sorted_tuples(queries.simhash_groups(spark, corpus_dir)) == expected_hex
    )
