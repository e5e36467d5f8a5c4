import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from onemark import OnemarkError
from onemark.llm import bpe, queries
from onemark.llm.vocabulary import load_vocabulary
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
)

FRAGMENTS = [
    *"abdl1!'é中😀 \n\t\r\0\x1c\x85\xa0\u2003\u0301²",
    *["  ", "'s", "'ll", "'re", "'S", " the", "<|endoftext|>", "<|endof", "text|>"],
]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(spark, vocabulary, tokenizer, texts):
    encoded_df = table(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    rows = encoded_df.withColumn("back", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == packed(
            tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.back == (row.text or "")


def test_edge_case_texts_match_reference(spark, vocabulary, tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(5000)]
    assert_matches_reference_tokenizer(spark, vocabulary, tokenizer, [None, "", *texts])


def test_unicode_code_points_match_reference(spark, vocabulary, tokenizer):
    code_points = [n for n in range(0, sys.maxunicode, 61) if not 0xD800 <= n <= 0xDFFF]
    texts = [f"a{chr(n)}'s 1{chr(n)} {chr(n)}!" for n in code_points]
    assert_matches_reference_tokenizer(spark, vocabulary, tokenizer, texts)


def test_long_words_and_texts_match_reference(spark, vocabulary, tokenizer):
    letters = "".join(random.Random(2).choices("etaoinsh", k=20_000))
    boundary_words = [letters[: bpe.SHORT_WORD_BYTES + delta] for delta in (-1, 0, 1)]
    texts = [
        "a" * 100_001,
        "ab" * 3000,
        " " * 5000 + "x",
        "=" * 777,
        letters,
        prose(1, 50_000),
    ]
    assert_matches_reference_tokenizer(
        spark, vocabulary, tokenizer, texts + boundary_words
    )


@pytest.mark.parametrize("texts", [[], [None], ["", ""], ["<|endoftext|>"]])
def test_handles_batches_without_regular_tokens(spark, vocabulary, tokenizer, texts):
    assert_matches_reference_tokenizer(spark, vocabulary, tokenizer, texts)


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, tokenizer):
    rng = random.Random(3)
    sequences = [
        rng.choices([*range(94, 256), 50256, 60000, 464], k=6) for _ in range(2000)
    ]
    df = table(spark, [(packed(ids),) for ids in sequences] + [(None,)], "ids binary")
    decoded = [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + [""]


def test_special_tokens_can_be_encoded_as_plain_text(spark, vocabulary):
    docs = with_colliding_columns(table(spark, [(None, "<|endoftext|>")] * 2))
    count_cols = {
        f"n{m}": bpe.token_count(bpe.encode("text", vocabulary, m))
        for m in (True, False)
    }
    rows = docs.withColumns(count_cols).collect()
    assert [(row.nTrue, row.nFalse) for row in rows] == [
        (1, 7)
    ] * 2 and colliding_columns_preserved(rows)


def test_invalid_bytes_are_encoded_as_replacement_characters(
    spark, vocabulary, tokenizer
):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_df = table(spark, [(b"a\xffb",)], "bytes binary").select(
        F.col("bytes").cast("string")
    )
    [row] = invalid_df.select(bpe.encode("bytes", vocabulary)).collect()
    assert row[0] == packed(tokenizer.encode("a\ufffdb").ids)


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(OnemarkError, match="not a plain byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_sample_corpus_round_trips(spark, corpus, sample_texts, tokenizer):
    rows = queries.token_round_trip(spark, corpus).collect()
    assert len(rows) == len(sample_texts)
    for row, encoding in zip(
        rows, tokenizer.encode_batch([sample_texts[r.doc_id] for r in rows])
    ):
        assert row.n_tokens == len(encoding.ids)
        assert row.ids_sha256 == hashlib.sha256(packed(encoding.ids)).hexdigest()
        assert (
            row.decoded_sha256
            == hashlib.sha256(sample_texts[row.doc_id].encode()).hexdigest()
        )
