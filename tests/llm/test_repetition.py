from dataclasses import replace
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm import RepetitionRules, drop_repetitive, measure_repetition
from counterweight.llm.repetition import suffix_array
from tests.llm import brute_force
from tests.llm.texts import generate_text

SCHEMA = "doc_id long, text string"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_starts] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, [*suffixes[1:], []])
    ]


def test_spans_and_longest_repeat_match_brute_force(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(list("abc"), size)) for size in rng.integers(0, 60, 300)
    ]
    texts += ["a a a a", "a a a a"]
    docs = spark.createDataFrame(enumerate(texts), SCHEMA).coalesce(1)
    for row in measure_repetition(docs, RepetitionRules(min_repeat_words=3)).collect():
        words = texts[row.doc_id].split()
        repeated_positions = sorted(brute_force.find_repeated_positions(words, 3))
        assert [
            pos for span in row.repeat_spans for pos in range(*span)
        ] == repeated_positions
        assert all(span.end not in repeated_positions for span in row.repeat_spans)
        repeat_lengths = [
            n
            for n in range(3, len(words))
            if brute_force.find_repeated_positions(words, n)
        ]
        assert row.longest_repeat == max(repeat_lengths, default=0)
        assert row.covered_fraction == len(repeated_positions) / max(len(words), 1)


def test_rules_reject_independently_and_accept_boundary_values(spark):
    def repeat_passage(passage, gap_words):
        return f"{passage} {generate_text(gap_words, seed=1)} {passage}"

    short_words = " ".join(f"w{n}" for n in range(15))
    expected_by_text = {
        generate_text(19, 0): (True, False),
        generate_text(20, 0): (False, True),
        repeat_passage(short_words, 69): (True, False),
        repeat_passage(short_words, 70): (False, True),
        repeat_passage(" ".join(letter * 40 for letter in "abcdefgh"), 100): (
            False,
            False,
        ),
        repeat_passage(generate_text(400, 2), 5_000): (False, True),
        repeat_passage(generate_text(401, 2), 5_000): (False, False),
    }
    docs = spark.createDataFrame(enumerate(expected_by_text), SCHEMA)
    result = sorted(
        measure_repetition(docs).select("doc_id", "base_failed", "kept").collect()
    )
    assert [row[1:] for row in result] == list(expected_by_text.values())
    assert sorted(row.doc_id for row in drop_repetitive(docs).collect()) == [1, 3, 5]
    assert (
        drop_repetitive(docs, replace(RepetitionRules(), max_longest_repeat=14)).count()
        == 1
    )


def test_rows_are_evaluated_independently_regardless_of_id(spark):
    text = generate_text(30, seed=0)
    rows = [(None, text), (1, text), (1, text), (1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    result = (
        measure_repetition(docs).select("doc_id", "n_repeat_words", "kept").collect()
    )
    assert result == [(None, 0, True), (1, 0, True), (1, 0, True), (1, 0, False)]
