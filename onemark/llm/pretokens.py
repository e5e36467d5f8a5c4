r"""Pre-tokenization: split texts into the words within which byte-level BPE merges apply.

Boundaries are computed per batch from each byte's character class, and match the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from onemark.llm.arrays import Ragged

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


class PreTokenizer:
    """Finds word boundaries, caching the class of each character it encounters."""

    def __init__(self, special_tokens: Collection[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)))
        self._ascii = bytes(map(_character_class, range(128))).ljust(256, b"\0")
        self._unicode = np.zeros(0, np.uint8)

    def cut(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets of word boundaries (including the end) and of special tokens."""
        data = texts.values
        special_spans = self._find_special(texts)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[texts.offsets] = hard_boundaries[special_spans.ravel()] = True
        classes = self._classes(data)
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]

        # The last whitespace character before a word joins it if it is a space, else is split off.
        is_whitespace = classes == _SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
        boundaries[1:-1] &= ~is_prefix_space
        boundaries[:-2] |= is_prefix_space
        boundaries[
            _character_starts(
                data, np.flatnonzero(is_last_whitespace & ~is_prefix_space)
            )
        ] = True

        _split_contractions(data, hard_boundaries, boundaries)
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        return np.flatnonzero(boundaries), special_spans[:, 0]

    def _find_special(self, texts: Ragged) -> np.ndarray:
        spans = []
        if self._special.pattern and self._special.search(
            data := texts.values.tobytes()
        ):
            for start, end in pairwise(texts.offsets.tolist()):
                spans += [
                    match.span() for match in self._special.finditer(data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        if len(non_ascii):
            code_points = np.frombuffer(
                data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
            )
            if code_points.max() >= len(self._unicode):
                self._unicode = np.pad(
                    self._unicode, (0, code_points.max() + 1 - len(self._unicode))
                )
            uncached = np.unique(code_points[self._unicode[code_points] == _UNSEEN])
            self._unicode[uncached] = [_character_class(point) for point in uncached]
            byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
            classes[non_ascii] = np.repeat(self._unicode[code_points], byte_lengths)
        return classes


def _character_class(point: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for sample, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(sample + chr(point))) == 1:
            return char_class
    return _SPACE


def _character_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for _ in range(3):
        offsets = offsets - (data[offsets] & 0xC0 == 0x80)
    return offsets


def _split_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, boundaries: np.ndarray
) -> None:
    """Update `boundaries` so a word-initial apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[boundaries[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
