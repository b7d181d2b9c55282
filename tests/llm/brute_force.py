"""Brute-force reference implementations of the corpus operators."""

import functools
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from counterweight.llm.bpe import tokenizer_path

WORD_BPE = tokenizer_path("word_bpe_49k.json")
BYTE_BPE = tokenizer_path("byte_bpe_50k.json")
PIECE_BPE = tokenizer_path("piece_bpe_32k.model")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@functools.cache
def library(file):
    return (
        SentencePieceProcessor(file)
        if file.endswith(".model")
        else Tokenizer.from_file(file)
    )


def token_ids(text, file=WORD_BPE):
    if file.endswith(".model"):
        return library(file).encode(text or "")
    return library(file).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def unpack_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def find_repeated_positions(items, ngram_size):
    """Return the positions covered by n-grams that occur at least twice."""
    ngrams = [
        tuple(items[start : start + ngram_size])
        for start in range(len(items) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(ngram_size)
    }


def compute_repetition_stats(text, ngram_size=8):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_positions = find_repeated_positions(doc_words, ngram_size)
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(doc_words[pos]) for pos in repeated_positions),
        "base_failed": len(doc_words) < 20
        or 100 * len(repeated_positions) > 30 * len(doc_words),
    }


def shingles(text, shingle_size):
    doc_words = words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(doc_words) - shingle_size + 1, bool(doc_words)))
    return {" ".join(doc_words[start : start + shingle_size]) for start in starts}


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_components(texts, shingle_size, threshold):
    shingle_sets = {key: shingles(text, shingle_size) for key, text in texts.items()}
    min_jaccard = Fraction(threshold)

    def is_near_duplicate(a, b):
        passes_size_filter = min(len(a), len(b)) > 0.5 * max(len(a), len(b))
        return passes_size_filter and (overlap := len(a & b)) >= min_jaccard * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    return connected_components(shingle_sets, edges)


def remove_cross_site_lines(texts, sites, min_sites):
    whitespace = " \t\v\f\r"
    sites_by_line = defaultdict(set)
    for text, site in zip(texts, sites, strict=True):
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(whitespace)] |= {site} - {None}
    boilerplate = {
        line for line in sites_by_line if line and len(sites_by_line[line]) >= min_sites
    }
    longest_body_lines = defaultdict(list)
    lines_in_emptied_docs = set()
    for text in set(texts) - {None}:
        lines = {line.strip(whitespace) for line in text.split("\n")}
        cleaned_text = "\n".join(
            line
            for line in text.split("\n")
            if line.strip(whitespace) not in boilerplate
        )
        body_lines = lines - boilerplate if 2 * len(cleaned_text) > len(text) else lines
        for line in lines & boilerplate:
            longest_body_lines[line].append(max(body_lines, key=lambda x: (len(x), x)))
        if lines - {""} <= boilerplate:
            lines_in_emptied_docs |= lines - {""}
    for line in lines_in_emptied_docs:
        affixes = {
            (body_line[:32], body_line[-32:]) for body_line in longest_body_lines[line]
        }
        prefixes, suffixes = map(set, zip(*affixes))
        if len(prefixes) + len(suffixes) - len(affixes) < max(
            min_sites, len(longest_body_lines[line]) / 20
        ):
            boilerplate.remove(line)
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if line.strip(whitespace) not in boilerplate
        )
        for text in texts
    ]


def top_matches(rows, queries, k):
    """Return each query's top ``k`` matches by inner product as (query id, rank, id, score).

    Both ``rows`` and ``queries`` are lists of (id, vector).
    """
    matches = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], start=1)
        matches += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(matches)
