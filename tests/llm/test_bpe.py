"""Tests for the BPE tree codec, using tiktoken as the reference implementation."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from draftlens.llm import bpe, queries
from draftlens.llm.batches import flatten_to_bytes
from draftlens.llm.pieces import SPLIT_PATTERN, find_piece_boundaries
from draftlens.llm.tables import read_corpus
from draftlens.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_CHARS = "ab eé世🙂'sltv1٣ \n\t\r\x1c\x85\xa0　.!<|>"


@pytest.fixture(scope="module", params=[1, 7, 1024])
def codec(request):
    return bpe.TreeCodec(
        tokenizer_file(queries.MULTILINGUAL_RANKS), leaf_bytes=request.param
    )


@pytest.fixture(scope="module")
def expected():
    return make_tiktoken_encoder(
        bpe.TreeCodec(tokenizer_file(queries.MULTILINGUAL_RANKS))
    )


def make_tiktoken_encoder(codec):
    encoding_kwargs = {"mergeable_ranks": codec.vocabulary.ranks, "special_tokens": {}}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, **encoding_kwargs
    ).encode_ordinary


def assert_round_trips(codec, reference_encoder, texts):
    for text, token_ids in zip(
        texts, codec.encode(pa.array(texts, pa.string())), strict=True
    ):
        assert token_ids.tolist() == reference_encoder(text)
        assert codec.decode(token_ids) == text.encode()


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=80), max_size=6))
def test_token_ids_are_independent_of_leaf_size(codec, expected, texts):
    assert_round_trips(codec, expected, texts)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS + "''rmd", max_size=12), max_size=6))
def test_piece_boundaries_match_split_pattern(texts):
    sizes = [
        len(piece.encode())
        for text in texts
        for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert (
        np.diff(
            find_piece_boundaries(*flatten_to_bytes(pa.array(texts, pa.string())))
        ).tolist()
        == sizes
    )


@pytest.mark.parametrize(
    "kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, member):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    data, offsets = flatten_to_bytes(
        pa.array([member + character for character in characters])
    )
    unsplit_indices = np.flatnonzero(
        ~np.isin(offsets[:-1] + 1, find_piece_boundaries(data, offsets))
    )
    expected = bytes(encoding.encode_ordinary("".join(characters))).decode()
    assert "".join(characters[index] for index in unsplit_indices) == expected


def test_pieces_longer_than_leaf_size_round_trip(codec, expected):
    long_word = generate_text(1, 900).replace(" ", "")
    texts = [
        "a" * 3001,
        " " * 2500 + "x",
        "ab" * 1500,
        "9" * 2049,
        "=" * 4097,
        long_word,
    ]
    assert_round_trips(codec, expected, [*texts, "<|endoftext|>", ""])


def test_piece_in_vocabulary_is_encoded_without_merges(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"abcde", b"bc", b"xab"]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    codec = bpe.TreeCodec(str(path), leaf_bytes=5)
    assert_round_trips(
        codec, make_tiktoken_encoder(codec), ["abcde", "abcdeabcde", "..abcde.", "xabc"]
    )


def test_join_is_associative(codec):
    data = b"internationalisationaaaaaaa"
    expected_ids = codec.vocabulary.merge(data)
    for i in range(len(data)):
        j = (i + len(data)) // 2
        parts = (data[:i], data[i:j], data[j:])
        a, b, c = (np.array(codec.vocabulary.merge(part), np.int32) for part in parts)
        assert (
            codec.join(codec.join(a, b, i, j - i), c, j, len(data) - j).tolist()
            == expected_ids
        )
        suffix_ids = codec.join(b, c, j - i, len(data) - j)
        assert codec.join(a, suffix_ids, i, len(data) - i).tolist() == expected_ids


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(np.array([10**6]))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_documents_round_trip(spark, expected, rows):
    codec = bpe.TreeCodec(tokenizer_file(queries.MULTILINGUAL_RANKS))
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(documents(spark, rows)), codec
    )
    actual = Counter((doc_id, *token_ids) for doc_id, token_ids in encoded_df.collect())
    assert actual == Counter((doc_id, *expected(text)) for doc_id, text in texts)
    decoded = Counter(collect_sorted_tuples(bpe.decode_documents(encoded_df, codec)))
    assert decoded == Counter((doc_id, text.encode()) for doc_id, text in texts)


def test_subtrees_joined_across_tasks_match_tiktoken(spark, expected):
    codec = bpe.TreeCodec(tokenizer_file(queries.MULTILINGUAL_RANKS), leaf_bytes=16)
    texts = [
        "a" * 701,
        " " * 500 + "x",
        generate_text(1, 300).replace(" ", ""),
        generate_text(2, 300),
        EDGE_CASE_CHARS * 9,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    encoded_df = bpe.encode_documents(documents(spark, rows), codec, segment_bytes=100)
    actual = Counter((doc_id, *token_ids) for doc_id, token_ids in encoded_df.collect())
    assert actual == Counter((doc_id, *expected(text)) for doc_id, text in rows)


def test_query_matches_tiktoken(spark, corpus_dir, expected):
    def compute_expected(doc_id, text):
        ids = expected(text or "")
        parts = (",".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    texts = collect_sorted_tuples(
        read_corpus(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(queries.token_round_trips(spark, corpus_dir)) == [
        compute_expected(*row) for row in texts
    ]
