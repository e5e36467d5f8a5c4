"""Test the queries on real data with injected duplicate rows, null IDs and duplicate IDs."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from onemark.llm import queries
from tests.llm import brute_force

ID_COLUMNS = {"documents": "doc_id", "pages": "page_id", "embeddings": "vec_id"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("redelivered")
    for name, id_column in ID_COLUMNS.items():
        source = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        rows = source.slice(0, 120).to_pylist()
        duplicate_rows = rows[1::7] + rows[3:4] * 8
        null_id_rows = [{**row, id_column: None} for row in rows[2::25]]
        reused_id_rows = [{**row, id_column: rows[5][id_column]} for row in rows[6::25]]
        new_id_rows = [
            {**row, id_column: 1_000_001 + n} for n, row in enumerate(rows[1::15])
        ]
        all_rows = (
            rows + duplicate_rows + null_id_rows * 2 + reused_id_rows + new_id_rows
        )
        pq.write_table(
            pa.Table.from_pylist(all_rows, source.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read(folder, table_name, column):
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return [(row[ID_COLUMNS[table_name]], row[column]) for row in rows]


@pytest.fixture(scope="module")
def docs(folder):
    return [(doc_id, text or "") for doc_id, text in read(folder, "documents", "text")]


def count_rows_by_columns(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_quality_metrics(spark, folder, docs):
    metric_names = list(brute_force.base_quality_metrics(""))
    assert count_rows_by_columns(
        queries.quality_verdicts(spark, folder), "doc_id", *metric_names
    ) == Counter(
        (doc_id, *brute_force.base_quality_metrics(text).values())
        for doc_id, text in docs
    )


def test_template_line_removal(spark, folder, docs):
    cleaned = brute_force.remove_template_lines({row: row[1] for row in docs})
    assert count_rows_by_columns(
        queries.template_free_texts(spark, folder), "doc_id", "text"
    ) == Counter((doc_id, cleaned[doc_id, text]) for doc_id, text in docs)


def test_near_duplicate_classes(spark, folder, docs):
    labels = brute_force.near_duplicate_classes(
        {n: text for n, (_, text) in enumerate(docs)}
    )

    def get_class_id_and_size(n):
        ids = [docs[other][0] for other in labels if labels[other] == labels[n]]
        return min(doc_id for doc_id in ids if doc_id is not None), len(ids)

    classes = queries.near_duplicate_classes(spark, folder)
    assert count_rows_by_columns(
        classes, "doc_id", "class_id", "class_size"
    ) == Counter(
        (doc_id, *get_class_id_and_size(n)) for n, (doc_id, _) in enumerate(docs)
    )


def test_repeated_substrings(spark, folder, docs):
    spans = brute_force.repeated_spans([text for _, text in docs], 200)
    result_df = queries.repeated_substrings(spark, folder)
    assert count_rows_by_columns(
        result_df, "doc_id", "n_spans", "kept_sha256"
    ) == Counter(
        (
            doc_id,
            len(doc_spans),
            hashlib.sha256(brute_force.without_spans(text, doc_spans)).hexdigest(),
        )
        for (doc_id, text), doc_spans in zip(docs, spans)
    )


def test_sequence_packing(spark, folder, docs, tokenizer):
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
        expected.update(
            (doc_id, n, zlib.crc32(chunk)) for n, chunk in enumerate(chunks)
        )
    assigned = queries.packed_pieces(spark, folder).collect()
    assert (
        Counter((row.doc_id, row.piece, row.ids_crc32) for row in assigned) == expected
    )
    assert max(brute_force.sequence_lengths(assigned)) <= 1024


def test_archive_records(spark, folder):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read(folder, "pages", "html")
    ]
    pages.sort(key=lambda row: (row[0] is not None, row[0]), reverse=True)
    responses, expected = {}, Counter()
    for page_id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", responses[digest])
            if digest in responses
            else ("response", None)
        )
        responses.setdefault(digest, page_id)
        expected[page_id, len(payload), digest, *type_and_ref] += 1
    assert (
        count_rows_by_columns(queries.archive_round_trip(spark, folder), "*")
        == expected
    )


def test_url_filtering(spark, folder):
    expected = Counter()
    for page_id, url in read(folder, "pages", "url"):
        match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        expected[
            page_id,
            host,
            path,
            *brute_force.match_url_rule(host, path, queries.URL_RULES),
        ] += 1
    assert count_rows_by_columns(queries.url_verdicts(spark, folder), "*") == expected


def test_nearest_vectors(spark, folder):
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in read(folder, "embeddings", "embedding")
        if vec_id is not None and vector is not None
    ]
    expected = brute_force.top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert count_rows_by_columns(
        queries.nearest_vectors(spark, folder), "*"
    ) == Counter(expected)
