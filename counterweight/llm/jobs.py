"""Jobs that run the corpus operators on the ``documents``, ``pages`` and ``embeddings`` tables.

When an operator produces token ids or files, its job returns their checksums so that runs can be
compared. Tokenizer files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from counterweight.llm.bpe import tokenizer_path
from counterweight.llm.curve_packing import pack_along_curve
from counterweight.llm.line_spread import remove_spread_lines
from counterweight.llm.minhash import MinHash
from counterweight.llm.near_duplicates import group_near_duplicates
from counterweight.llm.repetition import measure_repetition
from counterweight.llm.site_templates import extract_main_text
from counterweight.llm.token_counts import count_tokens
from counterweight.llm.token_store import write_token_store
from counterweight.llm.top_k import InnerProductIndex, quantized
from counterweight.llm.tree_encoding import tree_encode
from counterweight.llm.warc import read_warc, write_warc
from counterweight.sources.tables import read_table
from counterweight.workspace import make_unique_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
STORED_END_ID = 1
PACKED_END_ID = 2


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding its site template."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each document's token ids to ``output`` and return offsets, counts and checksums."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(WORD_TOKENIZER),
        output or make_unique_path(spark, "token-store"),
        STORED_END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return store.read(spark).select("doc_id", "start", "n_tokens", checksum)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it is suitable for training."""
    return measure_repetition(read_table(spark, data_dir, "documents")).drop(
        "repeat_spans"
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return tree_encode(
        documents, tokenizer_path(WORD_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, MinHash(shingle_words=3, threshold=0.85))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    documents = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(documents, tokenizer_path(PIECE_TOKENIZER))
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 20, find the top 20 others by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantized("embedding", 64).alias("vector"))
    matches = InnerProductIndex(vectors, "vec_id").search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )
    return matches.withColumnRenamed("id", "vec_id")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output`` and return metadata for the written records."""
    output = output or make_unique_path(spark, "web-archive")
    write_warc(read_table(spark, data_dir, "pages"), output)
    return read_warc(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def pack_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack document chunks into sequences of ``CONTEXT_TOKENS``, with token ids and checksums."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return pack_along_curve(documents, tokenizer, PACKED_END_ID, CONTEXT_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "token_ids",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, preserving copied articles."""
    cleaned = remove_spread_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")
