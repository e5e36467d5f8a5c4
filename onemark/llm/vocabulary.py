"""A byte-level BPE vocabulary, read from a file in the format of the `tokenizers` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from onemark.errors import OnemarkError
from onemark.llm.arrays import Ragged, to_ragged_bytes, splitmix64

DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes that map to their own code point; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding (about 1 MB), serialized with the tasks."""

    byte_tokens: np.ndarray
    pairs: pd.Index
    merged_tokens: np.ndarray
    spellings: Ragged
    special_tokens: dict[bytes, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair. A missing pair's -1 wraps to `NO_MERGE`."""
        indices = self.pairs.get_indexer(_pair_keys(left, right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to `DEFAULT_FILE` in the TOKENIZER_DIR directory.

    Truncation and padding settings are ignored. Files that need more than byte-level BPE, such as
    normalization or end-of-word suffixes, are rejected to avoid producing a different encoding.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    spec = json.loads(path.read_text("utf-8"))
    if not _is_plain_byte_level(spec):
        raise OnemarkError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = spec["model"]["vocab"]
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    ]
    merge_ids = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
    ]
    left, right, merged = np.array(merge_ids, np.uint32).reshape(-1, 3).T
    merge_ranks = np.full(max(vocab.values()) + 1, -1)
    merge_ranks[merged] = np.arange(len(merges))
    if (
        np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(merges))
    ).any():
        raise OnemarkError(f"{path} lists a merge before one that makes its parts")

    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_to_unicode = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        zip(unprintable, range(256, 512))
    )
    unicode_to_byte = {code_point: byte for byte, code_point in byte_to_unicode.items()}
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in special_tokens.items()}
    return Vocabulary(
        byte_tokens=np.array(
            [vocab[chr(byte_to_unicode[byte])] for byte in range(256)], np.uint32
        ),
        pairs=pd.Index(_pair_keys(left, right)),
        merged_tokens=merged.copy(),
        spellings=to_ragged_bytes(
            pa.array([id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)])
        ),
        special_tokens=special_tokens,
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique key per pair. Mixing is bijective and spreads keys across the hash table."""
    return splitmix64(left.astype(np.uint64) << 32 | right)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and not any(model.get(option) for option in model_options)
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )
