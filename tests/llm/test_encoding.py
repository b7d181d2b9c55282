"""Test BPE merging, tree encoding and token counting against the tokenizer libraries."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from counterweight.llm import count_tokens, decoded, tree_encode
from counterweight.llm.arrays import ROW_BYTES, slice_by_bytes
from counterweight.llm.bpe import SIMPLE_WORD_PATTERN, Encoder
from counterweight.llm.tree_encoding import (
    EncodedChunk,
    merge_chunks,
    split_into_leaves,
)
from tests.llm.brute_force import (
    BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    library,
    token_ids,
    unpack_ids,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

ENCODERS = {file: Encoder(file) for file in (WORD_BPE, BYTE_BPE)}
# Synthetic fragments that exercise edge cases at chunk and window boundaries.
FRAGMENTS = [
    *" \n\t'sadl1.!<_éΣİ中▁\x1c\x85\xa0",
    *("\N{COMBINING ACUTE ACCENT}", "\N{COMBINING GRAVE ACCENT BELOW}"),
    *(
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{HANGUL JONGSEONG KIYEOK}",
    ),
    *("<|endoftext|>", "'re", "ab", "the ", "Tion", "</w>", "  x"),
]
RUNS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 33, 70, 201])
)
TRICKY_TEXTS = st.lists(RUNS.map(lambda run: run[0] * run[1]), max_size=25).map("".join)


def encode_texts(texts, file=WORD_BPE):
    return [
        row.tolist()
        for row in ENCODERS[file].encode(pa.array(texts, pa.string())).rows()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        TRICKY_TEXTS | st.text() | st.from_regex(SIMPLE_WORD_PATTERN),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(texts) == list(map(token_ids, texts))


def test_simple_word_character_merges_match_reference_tokenizer():
    simple_chars = [
        c for c in map(chr, range(0x600)) if re.fullmatch(SIMPLE_WORD_PATTERN, c)
    ]
    texts = [f"{c} a{c}{c}b 1{c}2 !{c}? Σ{c}" for c in simple_chars]
    assert ENCODERS[WORD_BPE].merger and len(simple_chars) > 600
    assert encode_texts(texts) == list(map(token_ids, texts))


@pytest.mark.parametrize("file", ENCODERS, ids=["words", "bytes"])
@settings(max_examples=150, deadline=None, database=None)
@given(text=TRICKY_TEXTS, leaf_chars=st.integers(20, 400))
def test_merged_chunks_match_full_text_encoding(file, text, leaf_chars):
    leaves = split_into_leaves(text, leaf_chars)
    chunks = list(
        map(EncodedChunk, leaves, ENCODERS[file].encode(pa.array(leaves)).rows())
    )
    merged = merge_chunks(ENCODERS[file], chunks)
    assert (merged.text, merged.ids.tolist()) == (text, token_ids(text, file))


def test_merging_prose_chunks_reencodes_only_a_small_window():
    class TokenizerSpy:
        seen = 0

        def encode(self, text, **kwargs):
            self.seen += len(text)
            return library(WORD_BPE).encode(text, **kwargs)

    encoder = Encoder(WORD_BPE)
    text = generate_text(5_000, seed=1)
    leaves = split_into_leaves(text, len(text) // 2 + 1)
    chunks = list(map(EncodedChunk, leaves, encoder.encode(pa.array(leaves)).rows()))
    encoder.library = TokenizerSpy()
    assert merge_chunks(encoder, chunks).ids.tolist() == token_ids(text)
    assert len(leaves) == 2 and encoder.library.seen < 1_000


def docs_with_duplicate_and_null_ids(spark):
    rows = [
        (None if i % 3 == 0 else i // 2, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[-1], rows[-1], rows[3]]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_tree_encoding_round_trips_duplicate_rows_and_null_ids(spark):
    rows, docs = docs_with_duplicate_and_null_ids(spark)
    result = tree_encode(docs, BYTE_BPE, leaf_chars=3_000)
    result = result.withColumn("back", decoded("token_ids", BYTE_BPE)).collect()
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    assert Counter((row.doc_id, row.back) for row in result) == expected
    for row in result:
        ids = token_ids(row.back, BYTE_BPE)
        assert (unpack_ids(row.token_ids), row.n_tokens) == (ids, len(ids))


@pytest.mark.parametrize(
    "file", [PIECE_BPE, WORD_BPE, BYTE_BPE], ids=["pieces", "words", "bytes"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, file):
    rows, docs = docs_with_duplicate_and_null_ids(spark)
    docs = docs.withColumn("n_tokens", lit("replaced"))
    counts_df = count_tokens(docs, file, chunk_chars=0, batch_bytes=200_000)
    expected = [
        (*row, len(token_ids(row[1], file)), len((row[1] or "").encode()))
        for row in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    expected = token_ids("a\N{REPLACEMENT CHARACTER}b")
    assert count_tokens(docs, WORD_BPE).first().n_tokens == len(expected)
    assert unpack_ids(tree_encode(docs, WORD_BPE).first().token_ids) == expected


def test_batches_are_balanced_by_byte_size_not_row_count():
    texts = ["x" * 5_000] * 40 + [""] * 2_000
    batches = [
        texts[batch_slice] for batch_slice in slice_by_bytes(pa.array(texts), 50_000)
    ]
    sizes = [sum(len(text) + ROW_BYTES for text in batch) for batch in batches]
    assert sum(batches, []) == texts and 40_000 < min(sizes) <= max(sizes) < 56_000
