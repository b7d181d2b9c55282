"""Test each corpus job against SQL or brute force on typical, edge-case and empty tables."""

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest

from counterweight import cli
from counterweight.llm import jobs, jobs_sql, read_warc
from counterweight.workspace import checkpoint
from tests.llm import brute_force
from tests.llm.brute_force import PIECE_BPE, WORD_BPE, library, pack_ids, token_ids

JOBS = cli.discover_jobs(jobs)


@pytest.fixture(scope="module")
def runs(spark, data_dir, odd_corpus, empty_corpus):
    """Run every job on every corpus concurrently and return futures keyed by (job, directory)."""

    def run_job(job, corpus_dir):
        return checkpoint(job(spark, corpus_dir))

    with ThreadPoolExecutor(4) as pool:
        return {
            (job, corpus_dir): pool.submit(run_job, job, corpus_dir)
            for job in JOBS.values()
            for corpus_dir in (data_dir, odd_corpus, empty_corpus)
        }


@pytest.fixture
def result_of(runs, corpus):
    return lambda job: runs[job, corpus].result()


def test_cli_runs_job_by_name_and_persists_output(spark, odd_corpus, tmp_path):
    cli.run_job_command(JOBS, ["archived_pages", odd_corpus, str(tmp_path)])
    n_records = read_warc(spark, str(tmp_path / "stored")).count()
    assert (
        len(JOBS) == 10
        and spark.read.parquet(str(tmp_path / "result")).count() == n_records > 0
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.embedding_top_matches, jobs_sql.HIGHEST_INNER_PRODUCTS),
        (jobs.archived_pages, jobs_sql.ARCHIVE_RECORDS),
        (jobs.documents_without_boilerplate, jobs_sql.TEXTS_WITHOUT_COMMON_LINES),
    ],
    ids=["top_matches", "archive", "boilerplate"],
)
def test_job_matches_reference_sql(result_of, corpus, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected, result = conn.sql(sql), result_of(job)
        assert result.columns == expected.columns
        assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def test_main_text_matches_article_content(result_of, column_of):
    urls, expected = column_of("pages", "url"), []
    for page_id, markup in column_of("pages", "html").items():
        article = "".join(
            re.findall("<article>(.*)</article>", markup or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, urls[page_id], text, len(text)))
    result = result_of(jobs.page_main_texts).select("page_id", "url", "text", "n_chars")
    assert sorted(result.collect()) == sorted(expected)


def test_stored_token_ids_match_reference_in_doc_id_order(result_of, column_of):
    expected, start = [], 0
    for doc_id, text in sorted(column_of("documents", "text").items()):
        ids = [*token_ids(text), 1]
        expected.append((doc_id, start, len(ids), crc32(pack_ids(ids))))
        start += len(ids)
    assert sorted(result_of(jobs.stored_token_ids).collect()) == expected


def test_repetition_report_matches_brute_force(result_of, column_of):
    texts = column_of("documents", "text")
    rows = result_of(jobs.repetition_report).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = brute_force.compute_repetition_stats(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)
        assert row.kept or row.base_failed or row.n_repeat_words


def test_round_trip_matches_reference_tokenizer(result_of, column_of):
    expected = []
    for doc_id, text in column_of("documents", "text").items():
        ids = token_ids(text)
        decoded_bytes = (
            library(WORD_BPE).decode(ids, skip_special_tokens=False).encode()
        )
        digests = sha256(pack_ids(ids)).hexdigest(), sha256(decoded_bytes).hexdigest()
        expected.append((doc_id, len(ids), *digests))
    assert sorted(result_of(jobs.encoding_round_trip).collect()) == sorted(expected)


def test_near_duplicate_groups_match_brute_force(result_of, column_of):
    texts = column_of("documents", "text")
    expected = [
        (
            doc_id,
            len(brute_force.shingles(texts[doc_id], 3)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in brute_force.near_duplicate_components(
            texts, 3, "0.85"
        ).items()
    ]
    assert sorted(result_of(jobs.near_duplicate_groups).collect()) == sorted(expected)


def test_token_counts_match_reference_tokenizer(result_of, column_of):
    expected = []
    for doc_id, text in column_of("documents", "text").items():
        n_tokens = len(token_ids(text, PIECE_BPE))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096))
    assert sorted(result_of(jobs.document_token_counts).collect()) == sorted(expected)


def test_packing_includes_each_token_once_without_gaps(result_of, column_of):
    ids = {
        doc_id: [*token_ids(text), 2]
        for doc_id, text in column_of("documents", "text").items()
    }
    packed_counts, position = dict.fromkeys(ids, 0), 0
    pieces = result_of(jobs.packed_documents).collect()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert 0 < piece.length <= 4096 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            pack_ids(ids[piece.doc_id][piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {doc_id: len(ids[doc_id]) for doc_id in ids}
