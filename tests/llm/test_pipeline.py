import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import sequence_lengths
from tests.llm.tables import (
    colliding_columns_preserved,
    prose,
    table,
    with_colliding_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def collect_stage_results(spark, data_dir, rows):
    """Run the pipeline and return the packed chunks and the rows written by each earlier stage."""
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = with_colliding_columns(docs, "kept", "kept_text", "length")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")).collect()
    stages = [
        pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.column_names == docs.columns for stage in stages)
    return chunks, [stage.to_pylist() for stage in stages]


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, tokenizer):
    passage = prose(100, 60)
    footer = "Page 3 was served in 12 ms."
    texts = {n: f"{prose(n, 50)}\n{footer}" for n in range(5)}
    texts |= {
        10: None,
        11: "",
        12: "spam " * 50,
        13: f"Home | News | Shop\n{prose(13, 30)}",
    }
    texts |= {
        20: prose(20, 200),
        21: prose(20, 200),
        22: prose(20, 195),
        None: prose(23, 9000),
    }
    texts |= {
        30: f"{prose(30, 80)}A{passage}",
        31: f"{passage}B{prose(31, 80)}",
        32: passage,
    }
    texts |= dict.fromkeys(range(40, 50), prose(40, 50))
    rows = [(doc_id, text, None, "hot") for doc_id, text in texts.items()]
    chunks, stages = collect_stage_results(spark, tmp_path, rows + rows[-1:])

    ids = [{row["doc_id"] for row in stage} for stage in stages]
    dropped_ids = [before - after for before, after in zip([set(texts), *ids], ids)]
    assert dropped_ids == [{10, 11, 12}, set(range(41, 50)), {21, 22}, {32}]
    expected = {n: texts[n] for n in (0, 20, 40, None)} | {
        n: prose(n, 50) for n in range(1, 5)
    }
    expected |= {13: prose(13, 30), 30: texts[30], 31: f"B{prose(31, 80)}"}
    assert {row["doc_id"]: row["text"] for row in stages[-1]} == expected
    for stage in stages:
        assert colliding_columns_preserved(stage) and all(
            row["n_chars"] == len(row["text"]) for row in stage
        )

    assert max(sequence_lengths(chunks)) <= 1024
    for doc_id, text in expected.items():
        doc_chunks = sorted(
            (chunk.start, chunk.token_ids) for chunk in chunks if chunk.doc_id == doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in doc_chunks), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text).ids, 2]


def test_preserves_originals_and_fully_removes_near_duplicates(spark, tmp_path):
    rng = random.Random(1)

    def make_variant(seed, edit_fraction):
        """Generate synthetic paragraphs from `seed` and replace a fraction of their words."""
        tokens = words(seed, 1200)
        for position in rng.sample(range(1200), int(1200 * edit_fraction)):
            tokens[position] = words(rng.random(), 1)[0]
        return "\n".join(
            " ".join(tokens[start : start + 60]) + "." for start in range(0, 1200, 60)
        )

    texts = {
        0: make_variant("many", 0),
        **{n: make_variant("many", 0.05) for n in range(1, 9)},
    }
    texts |= {10: make_variant("one", 0), 11: make_variant("one", 0.04)}
    _, stages = collect_stage_results(
        spark, tmp_path, [(*row, None, None) for row in texts.items()]
    )
    assert {row["doc_id"]: row["text"] for row in stages[-1]} == {
        0: texts[0],
        10: texts[10],
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3, None]),
        ("minhash_near_dedup", [1, 3, None]),
        ("suffix_array_dedup", [1, 2, 3, 3, None]),
        ("best_fit_packing", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, kept):
    texts = [(1, None), (2, ""), *[(3, prose(3, 40))] * 2, (None, prose(4, 40))]
    docs = with_colliding_columns(
        table(spark, [(*row, None, None) for row in texts], DOCUMENTS_SCHEMA),
        "kept_text",
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").collect()
    assert Counter(row.doc_id for row in result) == Counter(kept)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert collect_stage_results(spark, tmp_path, []) == ([], [[]] * 4)
