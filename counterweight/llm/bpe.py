"""Encode and decode Arrow batches with the same output as the ``tokenizers`` library.

The library spends most of its time computing offsets that corpus jobs don't need. For
vocabularies with an end-of-word suffix, each distinct word in a batch is encoded only once, and
simple words use vectorized BPE merges in NumPy. Everything else falls back to the library.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from counterweight.llm.arrays import Ragged, lengths_to_offsets, split_words

ID_LIST_TYPE = pa.large_list(pa.uint32())

# Expected preprocessing config in the JSON file of a tokenizer with an end-of-word suffix.
WORD_END = "</w>"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Words whose preprocessing reduces to lowercasing and per-byte classification: printable ASCII
# except ' and <, plus Latin, Greek and Cyrillic letters that lowercase to a single letter.
SIMPLE_WORD_PATTERN = r"^[!-&(-;=-~À-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
MAX_SIMPLE_WORD_LENGTH = 48
# Merging uses about 100 bytes of memory per input byte.
MERGE_BATCH_WORDS = 16_384


def tokenizer_path(name: str) -> str:
    """Resolve ``name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Wraps a ``tokenizers`` JSON file. Serialized with tasks, so executors don't need the file."""

    def __init__(self, tokenizer_file: str):
        self.definition = Path(tokenizer_file).read_bytes()
        config = json.loads(self.definition)
        vocab_size = len(config["model"]["vocab"]) + len(config["added_tokens"])
        self.narrowest_id = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self.merger = (
            WordMerger(config["model"]) if _is_word_level_bpe(config) else None
        )

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode each text as token ids, adding no special tokens except an optional ``end_id``."""
        if self.merger:
            words, word_offsets = split_words(texts)
            words = words.dictionary_encode()
            id_lists = self._encode_words(words.dictionary).take(words.indices)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = self._encode_in_library(texts)
            offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values.to_numpy()
        if end_id is None:
            return Ragged(ids, offsets)
        terminated_ids = np.insert(ids, offsets[1:], self.narrowest_id.type(end_id))
        return Ragged(terminated_ids, offsets + np.arange(len(offsets)))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ``ids`` to text, including special tokens."""
        if self.library.decoder:
            rows = [row.tolist() for row in ids.rows()]
            return pa.array(
                self.library.decode_batch(rows, skip_special_tokens=False), pa.string()
            )
        # Match the library, which joins tokens with spaces when there is no decoder.
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._tokens.take(ids.values)
        )
        return pc.binary_join(tokens, " ")

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.library.id_to_token, range(self.library.get_vocab_size()))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(words, SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_simple &= pc.binary_length(words).to_numpy() <= MAX_SIMPLE_WORD_LENGTH
        simple = words.filter(is_simple)
        starts = range(0, len(simple), MERGE_BATCH_WORDS)
        merged = [
            self.merger.encode(simple.slice(start, MERGE_BATCH_WORDS))
            for start in starts
        ]
        fallback_ids = self._encode_in_library(words.filter(~is_simple))
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), len(simple) + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays([*merged, fallback_ids]).take(indices)

    def _encode_in_library(self, texts: pa.Array) -> pa.Array:
        # Encode one text at a time because the batch API starts a thread on every core.
        rows = [
            self.library.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return pa.array(rows, ID_LIST_TYPE)


class WordMerger:
    """Vectorized BPE encoder that merges the highest-priority pair of every word in each step."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self.merged_ids = np.array([vocab[left + right] for left, right in pairs])
        alphabet = _byte_level_alphabet()
        self.byte_ids = np.array(
            [[vocab[c + end] for c in alphabet] for end in ("", WORD_END)]
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. All ``words`` must match ``SIMPLE_WORD_PATTERN``."""
        text, offsets = Ragged.of_bytes(pc.utf8_lower(words))
        # Symbols form a linked list. -1 marks the end, and symbols merged into a neighbour.
        symbols = np.append(
            self.byte_ids[_piece_end_mask(text, offsets).view(np.uint8), text], -1
        )
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        merge_keys = self._offers(symbols, np.roll(symbols, -1), positions)
        active_starts = offsets[:-1]
        while len(active_starts):
            # Compare as unsigned so that negative keys (no merge) sort last.
            best = np.minimum.reduceat(merge_keys.view(np.uint64), active_starts).view(
                np.int64
            )
            active_starts = active_starts[best >= 0]
            best = best[best >= 0]
            left = best & 0xFFFFFFFF
            merged = self.merged_ids[best >> 32]
            right = next_pos[left]
            previous = prev_pos[left]
            following = next_pos[right]
            symbols[left], symbols[right], merge_keys[right] = merged, -1, -1
            next_pos[left], prev_pos[following] = following, left
            merge_keys[left] = self._offers(merged, symbols[following], left)
            merge_keys[previous] = self._offers(symbols[previous], merged, previous)
        is_token = symbols >= 0
        ids = symbols[is_token].astype(np.uint32)
        return pa.LargeListArray.from_arrays(lengths_to_offsets(is_token)[offsets], ids)

    def _offers(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Pack each pair's merge rank and position into a sort key; negative if it has no merge."""
        return self.pairs.get_indexer(left << 32 | right) << 32 | positions


def _is_word_level_bpe(config: dict) -> bool:
    model = config["model"]
    added = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and model.get("end_of_word_suffix") == WORD_END
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            "<" in token["content"] and len(token["content"].split()) == 1
            for token in added
        )
    )


def _byte_level_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 and up."""
    escaped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + escaped.index(byte) if byte in escaped else byte)
        for byte in range(256)
    ]


def _piece_end_mask(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag pre-token ends: each digit, and the last byte of a word, letter run or symbol run."""
    is_letter = ((text >= ord("a")) & (text <= ord("z"))) | (text >= 0x80)
    is_digit = (text >= ord("0")) & (text <= ord("9"))
    is_end = is_digit | np.roll(is_digit, -1) | (is_letter != np.roll(is_letter, -1))
    is_end[offsets[1:] - 1] = True
    return is_end
