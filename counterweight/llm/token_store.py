"""Compressed on-disk storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, so all documents share one Zstandard dictionary::

    dictionary.zdict     trained on the serialized token ids of a sample
    tokens-*.zst         one frame per document, sorted by document id
    tokens-*.idx         INDEX_MAGIC, dictionary SHA-256, one INDEX_ENTRY_DTYPE record per document
    _MANIFEST.json       dictionary SHA-256, token id dtype, ordered shard list; written last
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when, xxhash64

from counterweight.llm import shared_files
from counterweight.llm.arrays import (
    TOKEN_ID_DTYPE,
    Ragged,
    slice_by_bytes,
    batched_arrow_udf,
    lengths_to_offsets,
)
from counterweight.llm.bpe import Encoder
from counterweight.llm.frames import bounded_sample, sanitize_text
from counterweight.sources.files import qualify_path

DICTIONARY_FILE = "dictionary.zdict"
INDEX_MAGIC = b"TOKIDX01"
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("has_id", "?"),
        ("id", "<i8"),
        ("offset", "<u8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
INDEX_ENTRY_FORMAT = "<?qQII"
SHARD_SCHEMA = "name string, n_docs long, n_tokens long, first_id long, last_id long"
TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 2_000,
    short_bytes: int = 8 << 10,
    dictionary_bytes: int = 64 << 10,
    shard_bytes: int = 128 << 20,
    level: int = 3,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the tokens to a new or empty ``folder``.

    A null or empty text is stored as just ``end_id``. Each document is one frame, regardless of
    length. Document ids are integers, sorted nulls first. Rows with duplicate ids are all stored,
    ordered by text hash. Empty input produces a store with no shards. Other columns are ignored.

    The dictionary is trained on short documents, which benefit from it: at most ``sample_docs``
    complete texts of up to ``short_bytes`` each. Both limits affect only the output size.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    uri = shared_files.resolve_output_folder(spark, folder)
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )

    def encode_to_binary(batch: pa.Array) -> pa.Array:
        return encoder.encode(batch, end_id).to_binary(encoder.narrowest_id)

    short_text = when(octet_length("text") <= short_bytes, sanitize_text("text"))
    sample = bounded_sample(texts, "id", short_text, sample_docs)
    serialized = sample.select(
        batched_arrow_udf(encode_to_binary, "binary")("value")
    ).toArrow()[0]
    dictionary = shared_files.train_dictionary(serialized.to_pylist(), dictionary_bytes)
    digest = hashlib.sha256(dictionary)
    index_header = INDEX_MAGIC + digest.digest()
    with shared_files.published(f"{uri}/{DICTIONARY_FILE}") as stream:
        stream.write(dictionary)

    def iter_frames(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, int, bytes]]:
        compress = shared_files.make_compressor(dictionary, level).compress
        for chunk in (
            batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
        ):
            for doc_id, token_bytes in zip(
                chunk["id"].to_pylist(), encode_to_binary(chunk["text"]).to_pylist()
            ):
                yield doc_id, len(
                    token_bytes
                ) // encoder.narrowest_id.itemsize, compress(token_bytes)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = iter_frames(batches)
        for shard_index, first_frame in enumerate(frames):
            name = shared_files.task_file_name("tokens", shard_index)
            yield _write_shard(
                uri, name, chain([first_frame], frames), index_header, shard_bytes
            )

    sort_keys = ["id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.withColumn("text", sanitize_text("text")).mapInArrow(
        write_shards, SHARD_SCHEMA
    )
    manifest = {
        "dictionary_sha256": digest.hexdigest(),
        "id_type": encoder.narrowest_id.str,
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shards.collect())],
    }
    shared_files.write_manifest(spark, folder, manifest)
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a completed store written by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = shared_files.read_manifest(spark, folder)
        self.uri = qualify_path(spark, folder)
        self.shards = manifest["shards"]
        self.id_type = np.dtype(manifest["id_type"])
        with shared_files.open_input_file(f"{self.uri}/{DICTIONARY_FILE}") as stream:
            self.dictionary = stream.read()
        if hashlib.sha256(self.dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"{folder} was written with another dictionary")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document.

        ``start`` is the document's token offset within the whole store.
        """
        token_offsets = lengths_to_offsets(
            [shard["n_tokens"] for shard in self.shards]
        ).tolist()
        return shared_files.scan_files(
            spark,
            [
                (shard["name"], offset)
                for shard, offset in zip(self.shards, token_offsets)
            ],
            lambda shard: self._read_shard(*shard),
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, reading only its frame."""
        for shard in self.shards:
            if (
                shard["last_id"] is not None
                and shard["first_id"] <= doc_id <= shard["last_id"]
            ):
                index = self._index(shard["name"])
                first_match = index[index["has_id"] & (index["id"] == doc_id)][:1]
                if len(first_match):
                    with shared_files.open_input_file(
                        f"{self.uri}/{shard['name']}.zst"
                    ) as stream:
                        decompressor = shared_files.make_decompressor(self.dictionary)
                        return self._ids(
                            stream, first_match, decompressor
                        ).values.astype(TOKEN_ID_DTYPE)
        raise KeyError(doc_id)

    def _read_shard(self, name: str, base_offset: int) -> Iterator[pa.RecordBatch]:
        index = self._index(name)
        decompressor = shared_files.make_decompressor(self.dictionary)
        token_offsets = base_offset + lengths_to_offsets(index["n_tokens"])[:-1]
        splits = np.flatnonzero(np.diff(token_offsets // TOKENS_PER_READ)) + 1
        with shared_files.open_input_file(f"{self.uri}/{name}.zst") as stream:
            for entries, offsets in zip(
                np.split(index, splits), np.split(token_offsets, splits), strict=True
            ):
                token_ids = self._ids(stream, entries, decompressor)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": offsets,
                        "n_tokens": token_ids.lengths,
                        "token_ids": token_ids.to_binary(),
                    }
                )

    def _index(self, name: str) -> np.ndarray:
        header = INDEX_MAGIC + hashlib.sha256(self.dictionary).digest()
        with shared_files.open_input_file(f"{self.uri}/{name}.idx") as stream:
            if stream.read(len(header)) != header:
                raise ValueError(
                    f"{name} in {self.uri} was written with another dictionary"
                )
            return np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)

    def _ids(
        self,
        stream: pa.NativeFile,
        entries: np.ndarray,
        decompressor: zstandard.ZstdDecompressor,
    ) -> Ragged:
        """Return the token ids for consecutive index ``entries``, using a single read."""
        frame_offsets = lengths_to_offsets(entries["n_bytes"])
        compressed = stream.read_at(int(frame_offsets[-1]), int(entries["offset"][0]))
        frames = Ragged(np.frombuffer(compressed, np.uint8), frame_offsets).rows()
        token_ids = np.frombuffer(
            b"".join(map(decompressor.decompress, frames)), self.id_type
        )
        return Ragged(token_ids, lengths_to_offsets(entries["n_tokens"]))


def _write_shard(
    uri: str, name: str, frames: Iterator[tuple], index_header: bytes, shard_bytes: int
) -> pa.RecordBatch:
    """Write ``frames`` until the shard reaches ``shard_bytes`` and return its manifest entry."""
    index_buffer, offset = bytearray(), 0
    with shared_files.published(f"{uri}/{name}.zst") as stream:
        for doc_id, n_tokens, frame in frames:
            entry = (doc_id is not None, doc_id or 0, offset, len(frame), n_tokens)
            index_buffer += struct.pack(INDEX_ENTRY_FORMAT, *entry)
            offset += stream.write(frame)
            if offset + len(index_buffer) >= shard_bytes:
                break
    with shared_files.published(f"{uri}/{name}.idx") as stream:
        stream.write(index_header)
        stream.write(index_buffer)
    index = np.frombuffer(index_buffer, INDEX_ENTRY_DTYPE)
    doc_ids = index["id"][index["has_id"]]
    first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
    stats = {
        "n_docs": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
        "first_id": first_id,
        "last_id": last_id,
    }
    columns = {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    return pa.record_batch({"name": [name], **columns})
