import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from counterweight.llm import frames
from counterweight.operators import skew
from tests.llm.texts import EDGE_CASE_TEXTS, replace_words, generate_text

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    id key row rest line site places host digest payload original vector node component_id kept
    measures n_words n_tokens n_bytes n_removed_lines token_ids start offset score _salt _salts
""".split()


def build_edge_case_tables():
    article = generate_text(300, seed=1)
    texts = [
        *EDGE_CASE_TEXTS,
        article,
        article,
        article.upper(),
        replace_words(article, 2, seed=2),
    ]
    texts += [
        f"{generate_text(40, seed=n)}\nAll rights reserved." for n in range(10, 40)
    ]
    documents = [
        (3 * n - 10, text, None, None if n % 7 == 0 else f"site{n % 15}", None)
        for n, text in enumerate(texts)
    ]
    urls = [None, "", "not a url", "https://a.example/ü b\r\nc", "https://a.example/"]
    bodies = [
        article,
        article,
        "short",
        "short",
        article,
        generate_text(30_000, seed=3),
    ]
    html_docs = [
        None,
        "",
        *(f"<nav>Home</nav><article><p>{body}</article>" for body in bodies),
    ]
    pages = [(7 - n, urls[n % len(urls)], markup) for n, markup in enumerate(html_docs)]
    rng = random.Random(0)
    vectors = [
        [rng.choice([-0.5, 0.0, 0.26, 1.0]) for _ in range(3)] for _ in range(40)
    ]
    vectors += [
        None,
        [],
        [1.0],
        [0.5, None, 0.5],
        [float("nan"), 0, 0],
        [float("inf"), 0, 0],
    ]
    embeddings = [
        (20 * n - 100 if n > 30 else 10 * n - 100, v) for n, v in enumerate(vectors)
    ]
    return {"documents": documents, "pages": pages, "embeddings": embeddings}


def write_tables(output_dir, tables):
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(fields))
        for column in COLLIDING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a directory of typical, edge-case (with colliding extra columns) or empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def column_of(corpus):
    """Return a function that reads a column of a ``corpus`` table into a dict keyed by row id."""

    def read_column(table_name, column):
        table = pq.read_table(f"{corpus}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))

    return read_column


@pytest.fixture
def shuffled_lookups(monkeypatch):
    """Disable broadcast lookups and lower the skew threshold so a few rows make a hot key."""
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(skew, "JOIN_ROWS_PER_TASK", 5)
