from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
)

from counterweight.llm import drop_boilerplate, line_spread, remove_spread_lines
from counterweight.llm.line_spread import spread_lines
from tests.llm import brute_force
from tests.llm.texts import replace_words, generate_text

ROWS = [
    (1, "own one\nshared\n\nown two\nshared", "a"),
    (2, "  shared\r\nlocal", "b"),
    (2, "\tshared \n \n", "c"),
    (None, "shared\nlocal\ntwo sites", None),
    (None, "two sites\nShared", "a"),
    *[(3, "local\ntwo sites\nshared\nlocal", "b")] * 20,
    (4, None, "c"),
    (5, " \n", "d"),
    (6, "shared\nkept\n" * 100_000, "d"),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_lines_by_distinct_site_count_not_frequency(
    spark, request, monkeypatch, shuffled
):
    if shuffled:
        request.getfixturevalue("shuffled_lookups")
        monkeypatch.setattr(line_spread, "BROADCAST_LINES", 0)
    doc_ids, texts, sites = zip(*ROWS)
    cleaned = brute_force.remove_cross_site_lines(texts, sites, 3)
    expected = zip(
        doc_ids, cleaned, sites, ((text or "").count("shared") for text in texts)
    )
    result = remove_spread_lines(spark.createDataFrame(ROWS, SCHEMA), min_sites=3)
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_drops_boilerplate_only_documents(spark):
    docs = spark.createDataFrame(ROWS[:-1], SCHEMA).withColumn(
        "n_removed_lines", lit("mine")
    )
    result = drop_boilerplate(docs, min_sites=3)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert len(rows) == len(ROWS) - 2 and (2, "c") not in {
        (row.doc_id, row.source) for row in rows
    }
    assert (1, "own one\n\nown two", "a", "mine") in rows and (
        5,
        " \n",
        "d",
        "mine",
    ) in rows


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_only_boilerplate_from_duplicated_articles(
    spark, request, monkeypatch, shuffled
):
    if shuffled:
        request.getfixturevalue("shuffled_lookups")
        monkeypatch.setattr(line_spread, "BROADCAST_LINES", 0)
    # The article, its near-duplicates and the notice are synthetic.
    lines = [generate_text(60, seed) for seed in range(3)]
    notice = generate_text(25, seed=3)
    texts = ["\n".join(lines)] * 20 + [
        generate_text(40, seed) for seed in range(10, 22)
    ]
    for n in range(30):
        texts.append(
            "\n".join(replace_words(x, 1, n) if x == lines[n % 3] else x for x in lines)
        )
    rows = [(n, f"{text}\n{notice}", f"site{n % 20}") for n, text in enumerate(texts)]
    rows += [(100 + n, notice, f"site{n}") for n in range(20)]
    result = drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "text"
    )
    assert sorted(result.collect()) == list(enumerate(texts))


def test_exact_counts_correct_hll_estimation_errors(spark):
    """Line n appears on exactly n distinct sites."""
    sites = explode(sequence(col("id") * 5_000 + 1, col("id") * 5_001))
    lines = spark.range(300, 2_000, 7).select(
        col("id").alias("line"), sites.alias("site")
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", 8)).alias("sites")
    assert (
        lines.groupBy("line")
        .agg(estimate)
        .filter("(sites >= 1000) != (line >= 1000)")
        .count()
    )
    result = sorted(
        row.line for row in spread_lines(lines, 1_000, sketch_bits=8).collect()
    )
    assert result == list(range(1_000, 2_000, 7))
