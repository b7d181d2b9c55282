from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from counterweight.llm import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
    linking,
)
from counterweight.llm.star_components import star_components
from tests.llm import brute_force
from tests.llm.texts import replace_words, generate_text

SCHEMA = "doc_id long, text string"


def test_star_components_handles_chains_hubs_and_pairs(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(900, 999)),
        (-1, -2),
        (-2, -1),
        (5, 5),
    ]
    result = star_components(
        spark.createDataFrame([*edges, (7, None), (50, 50)], "a long, b long")
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted(result.collect()) == sorted(
        brute_force.connected_components(nodes, edges).items()
    )


def test_large_groups_near_threshold_match_brute_force(spark, monkeypatch):
    """Use small blocks so buckets and families are split and many members match no anchor."""
    monkeypatch.setattr(linking, "BLOCK_ROWS", 8)
    monkeypatch.setattr(linking, "MOST_WIDE_ROWS", 20)
    base_text = generate_text(200, seed=1)
    edit_chain = [generate_text(200, seed=2)]
    for step in range(30):
        edit_chain.append(replace_words(edit_chain[-1], 4, seed=step))
    texts = [replace_words(base_text, n % 9, seed=n) for n in range(120)] + edit_chain
    words = generate_text(102, seed=3).split()
    # The first text has 100 shingles; the other two contain exactly 85 and 84 of them.
    texts += [" ".join(words), " ".join(words[:87]), " ".join(words[-86:])]
    texts_by_id = dict(
        zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts)
    )
    expected = brute_force.near_duplicate_components(texts_by_id, 3, "0.85")
    result = group_near_duplicates(
        spark.createDataFrame(texts_by_id.items(), SCHEMA), MinHash(3, 0.85)
    )
    assert {row.doc_id: row.component_id for row in result.collect()} == expected
    full_text_group, at_threshold_group, below_threshold_group = list(
        expected.values()
    )[-3:]
    assert full_text_group == at_threshold_group != below_threshold_group


def test_find_spanning_edges_returns_forest_and_compares_duplicates_once():
    compared = []

    def make_comparator(values):
        def is_similar(probe, candidates):
            compared.extend(candidates)
            return np.abs(np.array(values)[candidates] - values[probe]) <= 1

        return is_similar

    assert (
        len(linking.find_spanning_edges(range(500), [0] * 500, 500, make_comparator))
        == len(compared)
        == 499
    )
    values = np.random.default_rng(2).integers(0, 90, 60).tolist()
    pairs = [
        (a, b) for a, b in combinations(range(60), 2) if abs(values[a] - values[b]) <= 1
    ]
    edges = linking.find_spanning_edges(range(60), values, 60, make_comparator)
    assert brute_force.connected_components(
        range(60), edges
    ) == brute_force.connected_components(range(60), pairs)


def test_signature_match_cutoff_approaches_threshold_for_longer_signatures():
    assert (
        MinHash().fewest_equal_minima,
        MinHash(threshold=1).fewest_equal_minima,
    ) == (97, 160)
    assert 0.77 < MinHash(bands=450, band_rows=20).fewest_equal_minima / 9_000 < 0.8


def test_signatures_estimate_jaccard_similarity(spark):
    texts = [
        text
        for n in range(60)
        for text in (generate_text(300, n), replace_words(generate_text(300, n), 8, n))
    ]
    docs = spark.createDataFrame(zip(texts), "text string")
    sketches_df = docs.select(MinHash().sketch(col("text")))
    signatures = np.array([list(row[0].signature) for row in sketches_df.collect()])
    shingle_sets = [brute_force.shingles(text, 5) for text in texts]
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
    ]
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.045


ARTICLE = generate_text(200, 4)
OTHER = generate_text(200, 5)
LONELY = generate_text(200, 6)
EDGE_CASE_ROWS = {
    (None, ARTICLE): (1, 4, False),
    (4, replace_words(ARTICLE, 1, 0)): (12, 4, True),
    (9, ARTICLE): (1, 4, False),
    (9, OTHER): (1, 9, True),
    (None, LONELY): (2, None, True),
    (5, "Two Words"): (1, 5, True),
    (6, " two\nWORDS"): (1, 5, False),
    (7, "Ünder"): (1, 7, True),
    (8, "ünder"): (1, 8, True),
    (1, None): (2, 1, True),
    (2, " "): (1, 2, True),
    (3, " "): (1, 3, True),
}


def edge_case_documents(spark):
    rows = [
        row for row, (n_copies, *_) in EDGE_CASE_ROWS.items() for _ in range(n_copies)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rows_with_null_and_duplicate_ids_are_grouped_by_text(spark):
    result = group_near_duplicates(edge_case_documents(spark)).collect()
    assert Counter(map(tuple, result)) == {
        (doc_id, len(brute_force.shingles(text, 5)), *expected): n_copies
        for (doc_id, text), (n_copies, *expected) in EDGE_CASE_ROWS.items()
    }


@pytest.mark.usefixtures("shuffled_lookups")
def test_keeps_one_row_per_group_with_broadcast_disabled(spark):
    result = drop_near_duplicates(edge_case_documents(spark)).collect()
    expected = {row: 1 for row, (*_, is_kept) in EDGE_CASE_ROWS.items() if is_kept} | {
        (1, None): 2
    }
    assert Counter(map(tuple, result)) == expected
