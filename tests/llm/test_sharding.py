"""Tests for sharding: balanced sizes, contiguous slot numbers and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import Row

from draftlens.llm import queries
from draftlens.llm.sharding import (
    Quotas,
    admit_moves,
    propagate_labels,
    shard_documents,
)
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples


def assert_valid_sharding(docs, rows, n_shards=8, slack=0.01):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    assert {row.shard for row in rows} <= set(range(n_shards))
    target_size = sum(row.size for row in rows) / n_shards
    max_doc_size = max(row.size for row in rows)
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - target_size)
            <= slack * target_size + max_doc_size
        )


def test_full_shards_swap_documents_within_quota():
    moves = [(0, 1, 9, 30), (0, 1, 2, 30), (1, 0, 5, 32), (2, 0, 1, 10)]
    rows = [Row("shard", "target", "priority", "size")(*move) for move in moves]
    expected = {(0, 1): 9, (1, 0): 5}, [102, 98, 100]
    assert admit_moves(rows, [100, 100, 100], Quotas(95, 105, 0)) == expected


def test_shard_deficit_is_limited_to_spare_bytes():
    rows = [
        Row(shard=0, target=target, priority=target, size=4) for target in (1, 2, 3)
    ]
    assert admit_moves(rows, [100] * 4, Quotas(95, 105, 0))[1] == [96, 100, 100, 104]
    assert admit_moves(rows, [100] * 4, Quotas(95, 105, 3))[1] == [92, 100, 104, 104]


def test_label_propagation_matches_reference(spark, caplog):
    rng = random.Random(2)
    neighbours = defaultdict(set)
    for a, b in (
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(60) for _ in range(3)
    ):
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    shard_by_id, quotas = {n: n % 2 for n in range(60)}, Quotas(28, 32, 0)
    rows = [{"doc_id": n, "shard": shard} for n, shard in shard_by_id.items()]
    initial = table(spark, "doc_id long, size long, shard int", rows, size=1)
    rows = [
        {"doc_id": n, "other": other} for n in neighbours for other in neighbours[n]
    ]
    assignments, loads = propagate_labels(
        initial, table(spark, "doc_id long, other long", rows), 2, quotas, 2
    )

    hash_buckets = dict(
        collect_sorted_tuples(initial.selectExpr("doc_id", "pmod(hash(doc_id), 256)"))
    )
    for step in range(2):
        candidate_moves = defaultdict(list)
        for n in shard_by_id:
            remote_neighbours = [
                other for other in neighbours[n] if shard_by_id[other] != shard_by_id[n]
            ]
            gain = 2 * len(remote_neighbours) - len(neighbours[n])
            if gain > 0 and any(
                (other < n) == (step == 0) for other in remote_neighbours
            ):
                candidate_moves[
                    shard_by_id[n], gain.bit_length(), hash_buckets[n]
                ].append(n)
        while True:
            proposed = shard_by_id | {
                n: 1 - shard_by_id[n] for ids in candidate_moves.values() for n in ids
            }
            if 28 <= sum(proposed.values()) <= 32:
                break
            del candidate_moves[
                min(
                    key
                    for key in candidate_moves
                    if key[0] == (sum(proposed.values()) < 28)
                )
            ]
        shard_by_id = proposed
    assert dict(
        collect_sorted_tuples(assignments, "doc_id", "shard")
    ) == shard_by_id and loads[1] == sum(shard_by_id.values())
    edge_cut = (
        sum(
            shard_by_id[n] != shard_by_id[other]
            for n in shard_by_id
            for other in neighbours[n]
        )
        // 2
    )
    assert f"{edge_cut} links are cut after 2 of 2 passes" in caplog.text


def test_colocates_groups_when_linked_rows_fill_every_shard(spark):
    docs = documents(spark, [(n, generate_text(n % 400, 20)) for n in range(8000)])
    assignments = shard_documents(docs).collect()
    assert_valid_sharding(docs, assignments)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert (
        sum(shard_by_id[n] != shard_by_id[n % 400] for n in shard_by_id) < 0.01 * 7600
    )


def test_label_propagation_keeps_most_community_edges_within_shards(spark):
    rng = random.Random(1)
    docs = documents(spark, [(n, f"{n:05}") for n in range(480)])
    edges = [
        (n, n // 12 * 12 + rng.randrange(12)) for n in range(480) for _ in range(5)
    ]
    rows = [{"a": a, "b": b} for a, b in [*edges, (1, None), (2, 9999)]]
    assignments = shard_documents(
        docs, table(spark, "a long, b long", rows), 4, 0.05, 6
    ).collect()
    assert_valid_sharding(docs, assignments, 4, 0.05)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.25 * len(edges)


def test_splits_oversized_group_and_colocates_small_groups(spark):
    texts = [generate_text(0, 20)] * 300 + [generate_text(n, 20) for n in range(1, 501)]
    texts += texts[300:340]
    docs = documents(spark, enumerate(texts))
    assignments = shard_documents(docs).collect()
    assert_valid_sharding(docs, assignments)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert len({shard_by_id[n] for n in range(300)}) >= 3
    assert sum(shard_by_id[n] == shard_by_id[n + 500] for n in range(300, 340)) >= 38


def test_assigns_all_edge_case_rows_independently_of_partitioning(spark):
    docs = documents(
        spark,
        [*make_edge_case_rows(), *((n, generate_text(n % 30, 900)) for n in range(50))],
    )
    assignments = shard_documents(with_conflicting_columns(docs))
    assert_valid_sharding(docs, assignments.collect())
    assert collect_sorted_tuples(assignments) == collect_sorted_tuples(
        shard_documents(docs.repartition(5))
    )


def test_empty_table_returns_no_rows(spark):
    assert shard_documents(documents(spark, [])).collect() == []


def test_query_colocates_duplicate_texts(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir, "documents")
    assignments = queries.document_shards(spark, corpus_dir).collect()
    shards_by_text = defaultdict(set)
    assert_valid_sharding(docs, assignments, slack=0)
    for row in assignments:
        shards_by_text[row.size, row.text_crc32].add(row.shard)
    assert len(shards_by_text) < len(assignments) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
