import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from counterweight.llm import InnerProductIndex, mtree, quantized, top_k
from tests.llm import brute_force

SCHEMA = "id long, vector array<long>"
COMPONENTS = st.integers(-2, 2) | st.integers(-(2**29), 2**29)


def run_search(vectors, n_queries, k, capacity):
    ids = np.arange(len(vectors))
    space = mtree.VectorSpace(vectors.shape[1], mtree.squared_lengths(vectors).max())
    pages = mtree.bulk_load(ids, vectors, space, capacity)
    assert max(len(page.refs) for page in pages) <= capacity
    threshold = np.full(n_queries, mtree.NO_SCORE), np.full(n_queries, mtree.NO_ID)
    search = mtree.BestFirstSearch(
        pages, space, ids[:n_queries], vectors[:n_queries], threshold, k
    )
    rows = list(enumerate(vectors.tolist()))
    expected = brute_force.top_matches(rows, rows[:n_queries], k)
    assert list(zip(*search.run())) == [
        (query, score, key) for query, _, key, score in expected
    ]
    return search


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 70), st.integers(1, 3)), elements=COMPONENTS
    ),
    st.integers(1, 5),
)
def test_subtree_search_is_exact_with_ties_and_large_values(vectors, k):
    run_search(vectors, len(vectors), k, capacity=4)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(30, 8))
    centers *= 1_000 / np.linalg.norm(centers, axis=1, keepdims=True)
    return (centers[np.arange(count) % 30] + 20 * rng.normal(size=(count, 8))).astype(
        np.int64
    )


def test_stored_bounds_prune_most_inner_products():
    search = run_search(make_clustered_vectors(3_000), 30, k=5, capacity=32)
    assert search.n_products < 0.1 * 30 * 3_000


def test_multi_subtree_search_with_skew_matches_brute_force(
    spark, monkeypatch, no_broadcasts
):
    for name, limit in (("SUBTREE_ROWS", 50), ("QUERY_ROWS", 16), ("PAGE_ENTRIES", 8)):
        monkeypatch.setattr(top_k, name, limit)
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    rows = list(
        zip(np.random.default_rng(1).permutation(900).tolist(), vectors.tolist())
    )
    index = InnerProductIndex(spark.createDataFrame(rows, SCHEMA))
    sizes = (
        index.pages.filter("is_leaf")
        .selectExpr("subtree", "size(refs) n")
        .groupBy("subtree")
    )
    assert max(size for _, size in sizes.sum("n").collect()) < 80
    actual = index.search(spark.createDataFrame(rows[:70], SCHEMA), k=25)
    assert sorted(actual.collect()) == brute_force.top_matches(rows, rows[:70], 25)


def test_search_handles_duplicate_ragged_and_invalid_input(spark):
    valid = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 0, 5]), (4, [2, 2])]
    invalid = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**31, 0])]
    df = spark.createDataFrame(valid + invalid, SCHEMA)
    queries = [*(valid[i] for i in (0, 1, 3, 4)), (8, [0, 1, 1, 9])]
    actual = InnerProductIndex(df).search(
        df.union(spark.createDataFrame(queries, SCHEMA)), 20
    )
    assert sorted(actual.collect()) == brute_force.top_matches(valid, queries, 20)
    with pytest.raises(ValueError):
        InnerProductIndex(df.limit(0)).search(df, 0)


def test_quantization_rounds_down_and_nulls_unrepresentable_values(spark):
    values = [0.26, -0.001, None, float("nan"), float("-inf"), 1e30]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantized("embedding", 64)).first()[0] == [
        16,
        -1,
        None,
        None,
        None,
        None,
    ]
