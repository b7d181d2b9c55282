"""Token counting without a shuffle. Token ids never leave the Python worker."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from counterweight.llm.arrays import slice_by_bytes, batched_arrow_udf, row_sums
from counterweight.llm.bpe import Encoder
from counterweight.llm.frames import sanitize_text

# A single space between alphanumerics. A counter's may_cut indicates if splitting there is safe.
SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class SentencePieceCounter:
    """Token counter backed by a SentencePiece model."""

    def __init__(self, model_file: str):
        self.definition = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=self.definition)
        pieces = model.id_to_piece(list(range(len(model))))
        self.may_cut = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        # A model that prepends a space to its input restores the one dropped at a chunk boundary.
        self.restores_space = model.normalize("a").startswith(SPACE_MARK)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.fromiter(
            map(len, self._model.encode(texts.to_pylist(), num_threads=1)), np.int64
        )


class JsonTokenizerCounter:
    """Token counter backed by a ``tokenizers`` JSON file."""

    restores_space = False

    def __init__(self, tokenizer_file: str):
        self.encoder = Encoder(tokenizer_file)
        config = json.loads(self.encoder.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.may_cut = self.encoder.merger is not None or (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
            and not any(" " in token["content"] for token in config["added_tokens"])
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self.encoder.encode(texts).lengths


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    chunk_chars: int = 1_024,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to ``docs``, replacing any columns with those names.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json``; no BOS or EOS
    tokens are added. Texts are split at the first safe boundary after every ``chunk_chars``
    characters, and the chunks are encoded in evenly sized batches of about ``batch_bytes``. Neither
    setting affects the counts: a text is not split if it or the tokenizer has no safe boundaries.
    A null or empty text has a count of 0. Each row is counted independently of other rows and
    columns, and empty input produces empty output.
    """
    is_sentencepiece = str(tokenizer_file).endswith(".model")
    counter = (
        SentencePieceCounter(tokenizer_file)
        if is_sentencepiece
        else JsonTokenizerCounter(tokenizer_file)
    )

    def split_into_chunks(text: str) -> Iterator[str]:
        start = 0
        while counter.may_cut and (
            boundary := SAFE_BOUNDARY_PATTERN.search(text, start + chunk_chars + 1)
        ):
            yield text[start : boundary.start()]
            start = boundary.end() if counter.restores_space else boundary.start()
        yield text[start:]

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        doc_chunks = pa.array(
            [list(split_into_chunks(text)) for text in texts.to_pylist()]
        )
        chunks = doc_chunks.flatten()
        lengths = [
            counter.lengths(chunks[batch])
            for batch in slice_by_bytes(chunks, batch_bytes)
        ]
        return pa.array(
            row_sums(np.concatenate(lengths), doc_chunks.offsets.to_numpy())
        )

    text = sanitize_text(text_col)
    n_tokens = batched_arrow_udf(count_batch_tokens, "long")(text)
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": n_tokens}
    )
