"""Test each pipeline stage against a brute-force reference run on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from counterweight.workspace import stage
from tests.llm import brute_force
from tests.llm.conftest import write_tables
from tests.llm.texts import replace_words, generate_text


def test_stages_match_brute_force_and_preserve_schema(spark, corpus):
    dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for name, stage_fn in corpus_pipeline.STAGES:
        dfs.append(stage(stage_fn(spark, dfs[-1], corpus), name))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, cleaned, deduplicated = (
        {row.doc_id: row for row in df.collect()} for df in dfs[:-1]
    )

    stats_by_id = {
        doc_id: brute_force.compute_repetition_stats(row.text)
        for doc_id, row in raw.items()
    }
    assert filtered == {
        doc_id: raw[doc_id]
        for doc_id, stats in stats_by_id.items()
        if not stats["base_failed"]
        and 10 * stats["repeat_chars"] <= 3 * stats["word_chars"]
    }
    rows = filtered.values()
    texts = brute_force.remove_cross_site_lines(
        [r.text for r in rows], [r.source for r in rows], 10
    )
    assert {doc_id: row.asDict() for doc_id, row in cleaned.items()} == {
        row.doc_id: row.asDict() | {"text": text, "n_chars": len(text)}
        for row, text in zip(rows, texts)
        if brute_force.words(text)
    }
    texts = {doc_id: row.text for doc_id, row in cleaned.items()}
    components = brute_force.near_duplicate_components(texts, 5, "0.8")
    assert deduplicated == {doc_id: cleaned[doc_id] for doc_id in components.values()}
    assert dict(dfs[-1].groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(brute_force.token_ids(row.text)) + 1
        for doc_id, row in deduplicated.items()
    }


def test_pipeline_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    article = generate_text(200, seed=1)
    notice = generate_text(25, seed=2)
    rows = [
        (3, article),
        (3, article),
        (4, replace_words(article, 1, 0)),
        (None, generate_text(50, 3)),
        (5, None),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in rows]
    rows += [(10 + n, notice, "en", f"site{n}", 0) for n in range(10)]
    pieces = corpus_pipeline.run(
        spark, write_tables(tmp_path, {"documents": rows})
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {3: 1, None: 1, 10: 1}


def test_packs_one_complete_copy_of_article_duplicated_across_sources(spark, tmp_path):
    article = "\n".join(generate_text(60, seed) for seed in range(3))
    notice = generate_text(25, seed=3)
    unique_texts = {50 + n: generate_text(40, seed=10 + n) for n in range(10)}
    texts = dict.fromkeys(range(20), article) | dict.fromkeys(range(30, 40), notice)
    texts |= {doc_id: f"{text}\n{notice}" for doc_id, text in unique_texts.items()}
    rows = [
        (doc_id, text, "en", f"site{doc_id % 20}", 0) for doc_id, text in texts.items()
    ]
    pieces = corpus_pipeline.run(spark, write_tables(tmp_path, {"documents": rows}))
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(brute_force.token_ids(text)) + 1
        for doc_id, text in ({0: article} | unique_texts).items()
    }
