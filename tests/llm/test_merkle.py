"""Tests for Merkle tree fingerprints and diffs against a pure-Python reference."""

import hashlib
import random
from collections import Counter

import pytest

from draftlens.llm.merkle import (
    compare_roots,
    compare_texts,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

PAIRS_SCHEMA = "doc_id long, text string, other string"
SENTENCE_TERMINATORS = tuple(".!?。！？")


def digest(level, content):
    return hashlib.sha256((level + content).encode()).hexdigest()


def hash_sections(text):
    groups = [[]]
    for index, line in enumerate((text or "").split("\n")):
        groups[-1].append((digest("p", line), index, len(line) + 1))
        if not line or digest("p", line)[0] in "01":
            groups.append([])
    return [
        (digest("s", "".join(leaf[0] for leaf in group)), group)
        for group in groups
        if group
    ]


def root_of(text):
    return digest("r", "".join(section_hash for section_hash, _ in hash_sections(text)))


def extract_sentences(text, paragraphs):
    lines = text.split("\n")
    for _, paragraph_index, _ in paragraphs:
        sentences = [""]
        for char in lines[paragraph_index] + "\n":
            is_terminated = sentences[-1].rstrip(" ").endswith(SENTENCE_TERMINATORS)
            if (
                is_terminated
                and char != " "
                and (char not in SENTENCE_TERMINATORS or sentences[-1].endswith(" "))
            ):
                sentences.append("")
            sentences[-1] += char
        yield from (
            (sentence, paragraph_index, index)
            for index, sentence in enumerate(sentences)
        )


def surplus(left_nodes, right_nodes):
    unmatched = Counter(node[0] for node in right_nodes)
    for node in left_nodes:
        unmatched[node[0]] -= 1
        if unmatched[node[0]] < 0:
            yield node


def reference_diff(old, new):
    old, new = old or "", new or ""
    trees = hash_sections(old), hash_sections(new)
    candidate_leaves = [
        [leaf for _, leaves in surplus(*sides) for leaf in leaves]
        for sides in (trees, trees[::-1])
    ]
    removed = list(surplus(*candidate_leaves))
    added = list(surplus(*candidate_leaves[::-1]))
    sentences = list(extract_sentences(old, removed)), list(
        extract_sentences(new, added)
    )
    removed_sentences = list(surplus(*sentences))
    added_sentences = list(surplus(*sentences[::-1]))
    diff_size = sum(
        len(sentence) for sentence, *_ in removed_sentences + added_sentences
    ) + 2 * (old != new)
    paragraph_indices = ([index for _, index, _ in side] for side in (removed, added))
    positions = (
        [sentence[1:] for sentence in side]
        for side in (removed_sentences, added_sentences)
    )
    return (
        pytest.approx(1 - diff_size / (len(old) + len(new) + 4)),
        *paragraph_indices,
        *positions,
    )


def expand_spans(spans):
    return [index for first, last in spans for index in range(first, last + 1)]


def compare_pairs(spark, pairs):
    rows = [
        {"doc_id": n, "text": old, "other": new} for n, (old, new) in enumerate(pairs)
    ]
    result_df = compare_texts(
        with_conflicting_columns(table(spark, PAIRS_SCHEMA, rows)), ["other"]
    )
    return sorted(result_df.collect())


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "b\na",
        "a\r\nb",
        "\n",
        "\n\n",
        digest("p", "ab"),
    ]
    docs = documents(spark, [*enumerate(texts * 2), *make_edge_case_rows()])
    actual = collect_sorted_tuples(
        fingerprint_documents(with_conflicting_columns(docs)), "doc_id", "fingerprint"
    )
    assert Counter(actual) == Counter(
        (row.doc_id, root_of(row.text)) for row in docs.collect()
    )
    assert len({root for _, root in actual}) == len(
        {row.text or "" for row in docs.collect()}
    )


def test_diff_locates_known_edits(spark):
    lines = [generate_text(n, 5) for n in range(60)]
    edited = [
        *lines[:10],
        "new",
        "newer",
        *lines[10:30],
        "changed",
        *lines[31:50],
        *lines[53:],
    ]
    text = "\n".join(lines)
    pairs = [
        (text, "\n".join(edited)),
        (text, text),
        (None, ""),
        ("a", "b"),
        ("a\nb", "b\na"),
    ]
    mixed, identical, empty, disjoint, reordered = (
        row.other_diff for row in compare_pairs(spark, pairs)
    )
    assert mixed.removed == [(30, 30), (50, 52)] and mixed.added == [(10, 11), (32, 32)]
    assert identical == empty == (1, [], [], [], [])
    assert disjoint == (0, [(0, 0)], [(0, 0)], [(0, 0)], [(0, 0)])
    assert reordered == (0.8, [], [], [], [])


def test_diff_locates_edited_sentence_within_line(spark):
    long_text = "".join(f"Item {n}. " for n in range(50_000))
    pairs = [
        ("One. Two! Three?", "One. 2! Three?"),
        (long_text, long_text.replace("Item 777.", "Gone.")),
    ]
    short_diff, long_diff = (row.other_diff for row in compare_pairs(spark, pairs))
    assert short_diff == (
        pytest.approx(1 - (5 + 3 + 2) / 34),
        [(0, 0)],
        [(0, 0)],
        [(0, 1)],
        [(0, 1)],
    )
    assert long_diff.removed_sentences == long_diff.added_sentences == [(0, 777)]
    assert 0.9999 < long_diff.likeness < 1


def test_inserted_paragraph_changes_only_one_section_hash(spark):
    lines = [generate_text(n, 5) for n in range(400)]
    docs = documents(spark, enumerate(map("\n".join, [lines, ["new", *lines]])))
    before, after = (
        {section.digest for section in row.tree.sections}
        for row in sorted(fingerprint_documents(docs).collect())
    )
    assert len(before) > 30 and len(before - after) <= 1 and len(after - before) == 1


def test_random_edits_match_reference_diff(spark):
    rng, pairs = random.Random(4), []
    line_pool = ["", "", " ", "🙂", *(generate_text(n, 3) for n in range(25))]
    fragments = ["Yes. ", "No!", "?", " ", "好。", "🙂", "\r", "3.5"]
    line_pool += ["".join(rng.choices(fragments, k=7)) for _ in range(25)]
    for _ in range(150):
        old = rng.choices(line_pool, k=rng.randrange(40))
        new = list(old)
        for _ in range(rng.randrange(4)):
            start = rng.randint(0, len(new))
            new[start : start + rng.randrange(4)] = rng.choices(
                line_pool, k=rng.randrange(4)
            )
        pairs.append(("\n".join(old), "\n".join(new)))
    for row, (old, new) in zip(compare_pairs(spark, pairs), pairs, strict=True):
        similarity, removed, added, *positions = row.other_diff
        assert (
            similarity,
            expand_spans(removed),
            expand_spans(added),
            *positions,
        ) == reference_diff(old, new)
        assert (row.fingerprint, row.other_fingerprint) == (root_of(old), root_of(new))
        assert row.digest == row["a.b"] == "mine"


def test_diff_handles_many_paragraphs_without_truncation(spark):
    lines = list(map(str, range(100_000)))
    pairs = [("\n".join(lines), "\n".join(lines[::2])), ("\n" * 100_000, "\n" * 99_990)]
    halved_diff, blank_diff = (row.other_diff for row in compare_pairs(spark, pairs))
    assert (
        expand_spans(halved_diff.removed) == list(range(1, 100_000, 2))
        and halved_diff.added == []
    )
    assert blank_diff.removed == [(99_991, 100_000)]


def test_compare_versions_uses_stored_trees(spark, tmp_path):
    old_df = documents(
        spark, [(1, "a\nb"), (1, "a\nb"), (2, "a\nb\nc"), (3, None), (None, "x")]
    )
    fingerprint_documents(old_df).write.parquet(f"{tmp_path}/trees")
    new_df = fingerprint_documents(
        documents(spark, [(1, "a\nb"), (2, "a\nB\nc"), (4, "d")])
    )
    assert collect_sorted_tuples(
        compare_versions(spark.read.parquet(f"{tmp_path}/trees"), new_df)
    ) == [
        (1, "unchanged", 1, [], [], [], []),
        (2, "edited", pytest.approx(8 / 14), [(1, 1)], [(1, 1)], [(1, 0)], [(1, 0)]),
        (3, "removed", *[None] * 5),
        (4, "added", *[None] * 5),
    ]


def test_compare_roots_does_not_require_tree_column(spark):
    old_df = fingerprint_documents(
        documents(spark, [(1, "a"), (2, "b"), (3, None), (None, "x")])
    )
    new_df = fingerprint_documents(
        documents(spark, [(1, "a"), (2, "B"), (4, ""), (None, "x")])
    )
    assert collect_sorted_tuples(
        compare_roots(old_df.drop("tree"), new_df.drop("tree"))
    ) == [
        (1, "unchanged", root_of("a"), root_of("a")),
        (2, "edited", root_of("b"), root_of("B")),
        (3, "removed", root_of(""), None),
        (4, "added", None, root_of("")),
    ]


def test_duplicate_ids_resolve_to_smallest_root_hash(spark):
    old = ["a\nb", "a\nc", "a\nd"] * 50
    new = ["e\na", "f\na", "a\ng\nh"] * 50
    versions = (
        fingerprint_documents(documents(spark, [(1, t) for t in texts]))
        for texts in (old, new)
    )
    (row,) = compare_versions(*versions).collect()
    _, status, similarity, removed, added, *positions = row
    expected = reference_diff(min(old, key=root_of), min(new, key=root_of))
    assert status == "edited"
    assert (
        similarity,
        expand_spans(removed),
        expand_spans(added),
        *positions,
    ) == expected


def test_empty_input_returns_no_rows(spark):
    trees_df = fingerprint_documents(documents(spark, []))
    assert (
        trees_df.collect()
        == compare_versions(trees_df, trees_df).collect()
        == compare_pairs(spark, [])
        == []
    )
