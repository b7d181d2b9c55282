"""Prepare text corpora for language-model training: extract, filter, deduplicate and pack."""

from counterweight.llm.curve_packing import pack_along_curve, padded_sequences
from counterweight.llm.line_spread import drop_boilerplate, remove_spread_lines
from counterweight.llm.minhash import MinHash
from counterweight.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
)
from counterweight.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from counterweight.llm.site_templates import TemplateRules, extract_main_text
from counterweight.llm.token_counts import count_tokens
from counterweight.llm.token_store import TokenStore, write_token_store
from counterweight.llm.top_k import InnerProductIndex, quantized
from counterweight.llm.tree_encoding import decoded, tree_encode
from counterweight.llm.warc import read_warc, write_warc

__all__ = [
    "InnerProductIndex",
    "MinHash",
    "RepetitionRules",
    "TemplateRules",
    "TokenStore",
    "count_tokens",
    "decoded",
    "drop_boilerplate",
    "drop_near_duplicates",
    "drop_repetitive",
    "extract_main_text",
    "group_near_duplicates",
    "measure_repetition",
    "pack_along_curve",
    "padded_sequences",
    "quantized",
    "read_warc",
    "remove_spread_lines",
    "tree_encode",
    "write_token_store",
    "write_warc",
]
