import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from counterweight.llm import pack_along_curve, padded_sequences
from counterweight.llm.curve_packing import hilbert_keys
from tests.llm.brute_force import WORD_BPE, library, token_ids, unpack_ids
from tests.llm.texts import EDGE_CASE_TEXTS

SCHEMA = "doc_id long, text string"
END_ID = 200


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(0)
    words = sorted(
        token[:-4] for token in library(WORD_BPE).get_vocab() if token.endswith("</w>")
    )
    topics = [
        rng.sample([word for word in words if word.isascii()], 60) for _ in range(10)
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 10], k=300)))
        for doc_id in range(400)
    ]
    pieces = pack_along_curve(spark.createDataFrame(rows, SCHEMA), WORD_BPE, END_ID)
    first_pieces = pieces.filter("start = 0").orderBy("sequence_id", "offset").collect()
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(first_pieces))
    assert (
        np.mean([(a.doc_id - b.doc_id) % 10 == 0 for a, b in pairwise(first_pieces)])
        > 0.7
    )


def test_sequences_contain_all_rows_and_are_independent_of_partitioning(
    spark, many_ranges
):
    rows = [
        (None if i % 3 == 0 else i // 2, text)
        for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    rows += [(i % 100, "one text that most rows share") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, second = (
        sorted(
            padded_sequences(
                pack_along_curve(df, WORD_BPE, END_ID, 64), 0, 64
            ).collect()
        )
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert first == second and [row.sequence_id for row in first] == list(
        range(len(first))
    )
    assert all(row.n_tokens == 64 for row in first[:-1])
    tokens = [token for row in first for token in unpack_ids(row.token_ids)]
    end_positions = [-1, *(i for i, token in enumerate(tokens) if token == END_ID)]
    assert len(tokens) == 64 * len(first) and not any(tokens[end_positions[-1] + 1 :])
    result = Counter(
        tuple(tokens[start + 1 : end]) for start, end in pairwise(end_positions)
    )
    assert result == Counter(tuple(token_ids(text)) for _, text in rows)
