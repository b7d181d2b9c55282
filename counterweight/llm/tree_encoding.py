"""Parallel BPE encoding that distributes long texts across tasks.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in
parallel. Adjacent chunks are then merged bottom-up. Each merge re-encodes a window around the
boundary, doubling it until its tokens align with both sides. The result is identical to encoding
the text in one pass.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
)

from counterweight.llm.arrays import (
    TOKEN_ID_DTYPE,
    Ragged,
    batched_arrow_udf,
    lengths_to_offsets,
    make_struct_array,
)
from counterweight.llm.bpe import Encoder
from counterweight.llm.frames import sanitize_text

INITIAL_WINDOW = 64
# One matching token shows that no BPE merge crosses it. The rest cover pre-tokenizer lookahead.
MIN_MATCHING_TOKENS = 6


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded independently."""

    text: str
    ids: np.ndarray


def tree_encode(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``id_col``, ``token_ids`` and ``n_tokens``.

    No special tokens are added. ``token_ids`` holds little-endian unsigned 32-bit integers. Only
    texts longer than ``leaf_chars`` characters are shuffled, and that setting does not affect the
    result. Null or empty texts produce no tokens. Rows with null or duplicate ids are encoded
    normally, empty input produces empty output, and other columns are ignored.

    ``round_trip`` adds ``decoded_text``, equivalent to :func:`decoded` but computed in the same
    Python worker.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    encoder = Encoder(tokenizer_file)
    result_schema = "token_ids binary" + ", decoded_text string" * round_trip

    def build_result(ids: Ragged) -> pa.Array:
        extra_fields = {"decoded_text": encoder.decode(ids)} if round_trip else {}
        return make_struct_array(token_ids=ids.to_binary(), **extra_fields)

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return build_result(encoder.encode(texts))

    def encode_leaves(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts).to_binary()

    @arrow_udf(result_schema)
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for leaves in (row.as_py() for batch in batches for row in batch):
            chunks = [
                EncodedChunk(leaf["text"], np.frombuffer(leaf["ids"], TOKEN_ID_DTYPE))
                for leaf in leaves
            ]
            ids = merge_chunks(encoder, chunks).ids
            yield build_result(Ragged(ids, lengths_to_offsets([len(ids)])))

    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    encoded = batched_arrow_udf(encode_short_texts, result_schema)("text")
    short_docs = texts.filter(~is_long).select("id", encoded.alias("out"))
    long_docs = (
        _leaves(texts.filter(is_long), leaf_chars)
        .withColumn("ids", batched_arrow_udf(encode_leaves, "binary")("text"))
        .groupBy("id", "digest")
        .agg(
            array_sort(collect_set(struct("place", "text", "ids"))).alias("leaves"),
            count_if(col("place") == 0).alias("copies"),
        )
        .select("id", "copies", merge_leaves("leaves").alias("out"))
        .select("id", "out", explode(sequence(lit(1), "copies")))
    )
    return short_docs.unionByName(long_docs.select(*short_docs.columns)).select(
        col("id").alias(id_col),
        "out.*",
        expr(f"octet_length(out.token_ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias(
            "n_tokens"
        ),
    )


def decoded(token_ids: Column | str, tokenizer_file: str) -> Column:
    """Decode ``token_ids`` to text, including special tokens. Null decodes to an empty string."""
    encoder = Encoder(tokenizer_file)

    def decode(ids: pa.Array) -> pa.Array:
        return encoder.decode(Ragged.of_bytes(ids, TOKEN_ID_DTYPE))

    return batched_arrow_udf(decode, "string")(coalesce(token_ids, lit(b"")))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split ``text`` in half and return the leaf chunks in order."""
    middle = _next_base_character(text, len(text) // 2)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_chunks(encoder: Encoder, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
    """Merge consecutive ``chunks`` into one, re-encoding around each boundary."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(encoder, chunks[:middle])
    right = merge_chunks(encoder, chunks[middle:])
    window = INITIAL_WINDOW
    while (ids := _splice(encoder, left, right, window)) is None:
        window *= 2
    return EncodedChunk(left.text + right.text, ids)


def _leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Explode texts into one row per leaf, rebalanced across partitions.

    ``digest`` distinguishes different texts with the same id.
    """

    def split_texts(batch: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_chars) for text in batch.to_pylist()]
        )

    leaves = batched_arrow_udf(split_texts, "array<string>")("text")
    return (
        texts.select("id", md5("text").alias("digest"), leaves.alias("leaves"))
        .select("id", "digest", posexplode_outer("leaves").alias("place", "text"))
        .hint("rebalance")
    )


def _splice(
    encoder: Encoder, left: EncodedChunk, right: EncodedChunk, window: int
) -> np.ndarray | None:
    """Return the concatenated text's token ids, or None if boundary effects exceed ``window``."""
    start = _next_base_character(left.text, len(left.text) - window)
    tail = left.text[start:]
    head = right.text[: _next_base_character(right.text, window)]
    tail_ids, head_ids, window_ids = (
        np.array(
            encoder.library.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        for text in (tail, head, tail + head)
    )
    # Tokens at either end of the window that the merge leaves unchanged are reused from the chunks.
    prefix_len = (
        0
        if tail == left.text
        else _stable_prefix_length(left.ids, tail_ids, window_ids)
    )
    if prefix_len is None:
        return None
    window_ids = window_ids[prefix_len:]
    suffix_len = (
        0
        if head == right.text
        else _stable_prefix_length(right.ids[::-1], head_ids[::-1], window_ids[::-1])
    )
    if suffix_len is None:
        return None
    return np.concatenate(
        [
            left.ids[: len(left.ids) - len(tail_ids) + prefix_len],
            window_ids[: len(window_ids) - suffix_len],
            right.ids[len(head_ids) - suffix_len :],
        ]
    )


def _stable_prefix_length(
    chunk_ids: np.ndarray, edge_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Return the length of the common prefix of ``edge_ids`` and ``window_ids``.

    Return None unless the prefix's last ``MIN_MATCHING_TOKENS`` tokens also match ``chunk_ids``.
    """
    prefix_len = _common_prefix_length(edge_ids, window_ids)
    overlap = (
        prefix_len
        + _common_prefix_length(edge_ids[::-1], chunk_ids[::-1])
        - len(edge_ids)
    )
    return prefix_len if overlap >= MIN_MATCHING_TOKENS else None


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _next_base_character(text: str, position: int) -> int:
    """Return the first safe split point at or after ``position``.

    Combining marks stay with their base character, as Unicode normalization may reorder them.
    """
    if position <= 0:
        return 0
    while position < len(text) and unicodedata.category(text[position]).startswith("M"):
        position += 1
    return position
