import shutil

import pytest
import zstandard

from counterweight.llm import TokenStore, write_token_store
from tests.llm.brute_force import WORD_BPE, token_ids, unpack_ids
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id long, text string"
TEXTS = {
    doc_id: f"{generate_text(30, seed=doc_id % 5)} {generate_text(5, seed=doc_id)}"
    for doc_id in range(-50, 550, 2)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token store ü")
    docs = spark.createDataFrame(TEXTS.items(), SCHEMA).repartition(5)
    write_token_store(docs, WORD_BPE, str(path), end_id=7, shard_bytes=4_000)
    return path


def test_shards_are_contiguous_and_ordered_by_doc_id(spark, folder):
    store, start = TokenStore(spark, str(folder)), 0
    assert len(store.shards) > 3
    for row, doc_id in zip(sorted(store.read(spark).collect()), TEXTS, strict=True):
        assert (row.doc_id, row.start) == (doc_id, start)
        assert unpack_ids(row.token_ids) == [*token_ids(TEXTS[doc_id]), 7]
        start += row.n_tokens


def test_reads_single_document_via_index(spark, folder):
    store = TokenStore(spark, str(folder))
    for doc_id in (-50, 0, 302, 548):
        assert store.document(doc_id).tolist() == [*token_ids(TEXTS[doc_id]), 7]
    for missing_id in (-52, 301, 550):
        with pytest.raises(KeyError):
            store.document(missing_id)


def test_dictionary_halves_compressed_size_of_short_documents(folder):
    serialized = (
        b"".join(n.to_bytes(2, "little") for n in token_ids(t)) for t in TEXTS.values()
    )
    size_without_dictionary = sum(len(zstandard.compress(ids)) for ids in serialized)
    assert (
        2 * sum(path.stat().st_size for path in folder.glob("*.zst"))
        < size_without_dictionary
    )


def test_skips_dictionary_when_corpus_has_no_short_documents(spark, tmp_path):
    docs = spark.createDataFrame(TEXTS.items(), SCHEMA)
    store = write_token_store(docs, WORD_BPE, str(tmp_path), end_id=7, short_bytes=50)
    stored = {
        row.doc_id: unpack_ids(row.token_ids) for row in store.read(spark).collect()
    }
    assert not store.dictionary
    assert stored == {doc_id: [*token_ids(text), 7] for doc_id, text in TEXTS.items()}


@pytest.mark.parametrize("pattern", ["*.zdict", "*.idx"])
def test_rejects_dictionary_hash_mismatch(spark, folder, tmp_path, pattern):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    for path in copy_dir.glob(pattern):
        # Simulate corruption of the dictionary or its stored hash.
        path.write_bytes(path.read_bytes()[:10] + b"wrong" + path.read_bytes()[15:])
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore(spark, str(copy_dir)).document(-50)


def test_stores_all_rows_with_null_and_duplicate_ids(spark, tmp_path):
    rows = [
        (None if i % 4 == 0 else i % 3, text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    store = write_token_store(
        spark.createDataFrame(rows, SCHEMA), WORD_BPE, str(tmp_path), 1
    )
    stored = sorted(store.read(spark).collect(), key=lambda row: row.start)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(
        (doc_id for doc_id, _ in rows),
        key=lambda doc_id: -1 if doc_id is None else doc_id,
    )
    assert sorted(
        (str(row.doc_id), unpack_ids(row.token_ids)) for row in stored
    ) == sorted((str(doc_id), [*token_ids(text), 1]) for doc_id, text in rows)


def test_rejects_overwriting_existing_store_and_reading_incomplete_store(
    spark, folder, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_store(spark.createDataFrame([], SCHEMA), WORD_BPE, str(folder), 1)
    with pytest.raises(FileNotFoundError, match="never finished"):
        TokenStore(spark, str(tmp_path))
