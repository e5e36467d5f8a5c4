"""Quality filtering: remove non-prose lines, then check how much of each document was removed.

Documents are evaluated independently, so the job is a single scan without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from onemark.llm.arrays import (
    Ragged,
    batch_udf,
    to_ragged_bytes,
    splitmix64,
    duplicate_mask,
    lengths_to_offsets,
    row_sums,
    make_struct_array,
)
from onemark.llm.frames import with_fields
from onemark.llm.words import find_words, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
# Punctuation that is uncommon in prose, in addition to SYMBOLS.
RARE_MARKS = b"!?^~={}\\"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
MENU_SEPARATOR = r"\s[|>/»›·•](\s|$)"
# Lines that consist only of a navigation link.
MENU_LINE = (
    r"^\W*(back to top|click here|home|learn more|log ?(in|out)|(next|previous) (page|post)"
    r"|read more|share (this|on \w+)|sign (in|up)|skip to (main )?content)\W*$"
)
# Phrases found in legal, consent and browser notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the .{1,40} licen[cs]e",
    "subscribe to our newsletter",
    "terms of (use|service)",
    "(we use|site uses) cookies",
)

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long,
    n_boilerplate_lines long, lost_chars long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Text percentages are measured in code points within words."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_mark_percent: int = 20
    tolerated_marks: int = 3
    max_words_per_menu_item: int = 3
    max_notice_words: int = 30
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES
    max_lost_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add each document's `clean_text`, a `kept` flag, and the underlying quality metrics.

    A line containing words is removed if it fails any rule, and counted under the first it fails:

    - navigation: short items between separators, or a common link such as "Read more";
    - boilerplate: a short line containing a phrase from a legal, consent or browser notice;
    - punctuation: no sentence terminator, or too many symbols and rare punctuation marks.

    A document is rejected if the ratio of `lost_chars` in those lines to `word_chars` is too high,
    or if `base_failed` is set: it has too few words, or too many `n_repeat_words` (words covered
    by a repeated n-gram). `n_symbols` and `n_dup_lines` (lines with words that duplicate an
    earlier line) are informational only. All metrics are computed on the full original text.

    Null text is treated as empty and rejected with all counts zero. Duplicate rows get the same
    result, and empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.
    """
    return with_fields(
        docs,
        batch_udf(partial(_evaluate_batch, rules=rules), _VERDICT_SCHEMA)(text_column),
    )


def _evaluate_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    doc_lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = doc_lines.flatten()
    doc_offsets = doc_lines.offsets.to_numpy()
    line_bytes = to_ragged_bytes(lines)
    words = find_words(line_bytes)
    line_words = np.diff(words.offsets)
    continuation_bytes = row_sums(line_bytes.values & 0xC0 == 0x80, line_bytes.offsets)
    line_chars = row_sums(words.sizes, words.offsets) - continuation_bytes
    line_symbols = _count_bytes(line_bytes, SYMBOLS)

    line_marks = line_symbols + _count_bytes(line_bytes, RARE_MARKS)
    failures = {
        "navigation": _is_navigation(lines, line_words, rules),
        "boilerplate": _is_notice(lines, line_words, rules),
        "punctuation": _is_badly_punctuated(lines, line_marks, line_chars, rules),
    }
    removed = np.zeros(len(lines), bool)
    removed_counts = {}
    for rule, failed in failures.items():
        first_failure = failed & ~removed & (line_words > 0)
        removed_counts[rule] = row_sums(first_failure, doc_offsets)
        removed |= first_failure

    hashes = Ragged(word_hashes(line_bytes.values, words), words.offsets[doc_offsets])
    n_words = hashes.lengths
    repeats = _count_repeated_ngram_words(hashes, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (
        100 * repeats > rules.max_repeat_percent * n_words
    )
    word_chars = row_sums(line_chars, doc_offsets)
    lost_chars = row_sums(line_chars * removed, doc_offsets)
    clean_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(~removed)[doc_offsets], lines.filter(~removed)
    )
    return make_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=row_sums(line_symbols, doc_offsets),
        n_dup_lines=row_sums(
            _flag_duplicate_lines(lines, doc_offsets) & (line_words > 0), doc_offsets
        ),
        n_repeat_words=repeats,
        base_failed=base_failed,
        kept=~base_failed & (100 * lost_chars <= rules.max_lost_percent * word_chars),
        n_punctuation_lines=removed_counts["punctuation"],
        n_navigation_lines=removed_counts["navigation"],
        n_boilerplate_lines=removed_counts["boilerplate"],
        lost_chars=lost_chars,
        clean_text=pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    )


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    has_short_items = n_words - n_separators <= rules.max_words_per_menu_item * (
        n_separators + 1
    )
    return (n_separators >= 2) & has_short_items | _matches(lines, MENU_LINE)


def _is_notice(lines: pa.Array, n_words: np.ndarray, rules: QualityRules) -> np.ndarray:
    is_notice = (n_words <= rules.max_notice_words) & bool(rules.notice_phrases)
    is_notice[is_notice] = _matches(
        lines.filter(is_notice), "|".join(rules.notice_phrases)
    )
    return is_notice


def _is_badly_punctuated(
    lines: pa.Array, n_marks: np.ndarray, n_chars: np.ndarray, rules: QualityRules
) -> np.ndarray:
    too_many_marks = (n_marks > rules.tolerated_marks) & (
        100 * n_marks > rules.max_mark_percent * n_chars
    )
    return too_many_marks | ~_matches(lines, SENTENCE_END)


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _count_bytes(lines: Ragged, target_bytes: bytes) -> np.ndarray:
    table = bytes(value in target_bytes for value in range(256))
    return row_sums(
        np.frombuffer(lines.values.tobytes().translate(table), bool), lines.offsets
    )


def _flag_duplicate_lines(lines: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same document."""
    codes = Ragged(lines.dictionary_encode().indices.to_numpy(), doc_offsets)
    _, first_indices = np.unique(
        codes.owners * len(lines) + codes.values, return_index=True
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeated_ngram_words(words: Ragged, ngram_size: int) -> np.ndarray:
    """Count the words in each document that are covered by an n-gram repeated within it."""
    ngram_hashes = window_hashes(words.values, ngram_size)
    doc_indices = words.owners
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[ngram_size - 1 :]
    )
    repeat_starts = starts[
        duplicate_mask(ngram_hashes[starts] + splitmix64(doc_indices[starts]))
    ]
    covered = np.zeros(len(doc_indices), bool)
    for offset in range(ngram_size):
        covered[repeat_starts + offset] = True
    return row_sums(covered, words.offsets)
