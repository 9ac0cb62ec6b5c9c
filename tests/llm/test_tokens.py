"""Test token counts, token IDs and sequence packing against the tokenizers library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.arrays import HashTable
from footfall.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from footfall.llm.tables import resolve_tokenizer_path
from footfall.llm.tokens import CachedTokenizer, EncodingCache, PreTokens, count_tokens
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, get_physical_plan

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def reference_token_ids(vocabulary: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("vocabulary", [WORD_LEVEL, BYTE_LEVEL])
def test_cached_encoding_matches_reference_on_random_texts(vocabulary):
    parts = [*"aZé1.' \n\t\r\x0b\x1c\x85\xa0 　́Σ語😀", " ", "'s", "<|endoftext|>"]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    expected = reference_token_ids(vocabulary, texts)
    tokenizer = CachedTokenizer(Path(resolve_tokenizer_path(vocabulary)).read_bytes())
    lengths, ids = tokenizer.encode(pa.array(texts))
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [id_ for token_ids in expected for id_ in token_ids]
    assert tokenizer.count(pa.array(texts), HashTable(0)).tolist() == lengths.tolist()


def test_full_cache_resets_and_returns_correct_encodings():
    def encode_as_bytes(words):
        encoded = [list(word.encode()) for word in words.to_pylist()]
        return np.array(list(map(len, encoded))), np.concatenate(encoded)

    cache = EncodingCache(encode_as_bytes, entries=100)
    for seed, n_words in enumerate([5, 5, 60, 60, 5, 400, 5]):
        tokens = PreTokens.of(pa.array([generate_text(seed % 3, n_words)]))
        entries = cache.entries(tokens, np.arange(n_words))
        ids = np.concatenate(
            [cache.ids[cache.offsets[n] : cache.offsets[n + 1]] for n in entries]
        )
        assert bytes(ids.tolist()).decode() == generate_text(seed % 3, n_words)


def test_rejects_tokenizer_that_crosses_word_boundaries():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    with pytest.raises(ValueError, match="across word ends"):
        CachedTokenizer(json.dumps(config).encode())


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), ["n_tokens", "length"]
    )
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(WORD_LEVEL), table_entries=500
    )
    lengths = map(len, reference_token_ids(WORD_LEVEL, (text for _, text in rows)))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows(
        counts_df, [(*row, "extra", length) for row, length in zip(rows, lengths)]
    )


def test_packed_sequences_round_trip_all_documents(spark):
    rows = make_edge_case_documents(30_000) + [
        (n, "a" + " a" * n) for n in range(60, 130)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), ["ids", "length", "offset"]
    )
    pieces_df = split_into_pieces(
        docs_df, resolve_tokenizer_path(BYTE_LEVEL), end_id=2, capacity=64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, ["size", "rank", "sequence_id"]),
        capacity=64,
    )
    lengths = plain.sequence_lengths(packed_df.collect())
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 2

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTE_LEVEL, (text for _, text in rows))
    ):
        ends = range(len(ids) % 64 + 1, len(ids) + 2, 64)
        expected += [
            (doc_id, n, [*ids, 2][max(end - 64, 0) : end]) for n, end in enumerate(ends)
        ]
    actual = [
        (piece.doc_id, piece.piece, ids[piece.offset :][: piece.length].tolist())
        for sequence in assemble_sequences(packed_df).collect()
        for ids in [np.frombuffer(sequence.ids, "<u4")]
        for piece in sequence.pieces
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_packs_skewed_lengths_with_large_capacity(spark):
    lengths = [700] * 3000 + [1, 2, 3, 5001, 5001, *range(10, 5000, 97)]
    packed_pieces = pack_pieces(
        create_df(spark, "length long", zip(lengths)), capacity=5001
    ).collect()
    sequence_lengths = plain.sequence_lengths(packed_pieces)
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) <= 5001
    assert len(sequence_lengths) < 1.03 * sum(lengths) / 5001


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(create_df(spark, "length long", [(length,)]), capacity=8)


def test_empty_tables(spark):
    docs_df = documents(spark, [])
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL)
    assert count_tokens(docs_df, tokenizer_path).collect() == []
    assert (
        pack_pieces(split_into_pieces(docs_df, tokenizer_path, 2, 8), 8).collect() == []
    )
