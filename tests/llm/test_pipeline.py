"""Test the pipeline end to end on a synthetic corpus that exercises every filtering stage."""

import textwrap
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from photolocus.execution import store
from photolocus.llm import jobs
from photolocus.llm.tables import read_table
from photolocus.llm.tokenizing import (
    load_tokenizer,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, sort_rows, prose

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
CLEAN_DOCUMENTS = [
    (i, f"{prose(40, seed=i)}\nthe same footer on every page") for i in range(100, 160)
]
# The three made-up words are placeholders for insults.
TOXIC_DOCUMENTS = [
    (i, f"{prose(40, seed=i)} grobnik zarf snerd") for i in range(200, 220)
]
EXACT_DUPLICATE = (300, CLEAN_DOCUMENTS[0][1])
# The same text rewrapped into shorter lines: no line matches, but the fingerprint does.
REWRAPPED_DOCUMENTS = [
    (301, prose(600, seed=7)),
    (302, textwrap.fill(prose(600, seed=7), 300)),
]
# A near-duplicate that line deduplication alone would reduce to a short fragment.
NEAR_DUPLICATE = (303, f"{CLEAN_DOCUMENTS[1][1]}\nand one more line")


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = make_df(
        spark,
        [(*row, None, row[1] and len(row[1]) or 0) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCUMENTS)) for doc_id, text in rows]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def unpack_sequences(sequences_df) -> list[tuple[int, list[int]]]:
    pieces = []
    for row in sequences_df.collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) == sum(row.lengths) <= 2048
        pieces += zip(
            row.doc_ids,
            map(np.ndarray.tolist, np.split(token_ids, np.cumsum(row.lengths)[:-1])),
            strict=True,
        )
    return pieces


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(
        read_tokenizer_definition(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, tmp_path, tokenizer
):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCUMENTS,
            *TOXIC_DOCUMENTS,
            EXACT_DUPLICATE,
            *REWRAPPED_DOCUMENTS,
            NEAR_DUPLICATE,
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    docs_df = input_df = read_table(spark, data_dir, "documents")
    removed_ids_by_stage = [
        {doc_id for doc_id, _ in TOXIC_DOCUMENTS},
        {300, 303},
        {302, 9002, 9003},
    ]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        ids_before, docs_df = {row.doc_id for row in docs_df.collect()}, store(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        assert ids_before - {row.doc_id for row in docs_df.collect()} == removed_ids
    retained_rows = docs_df.collect()
    assert [row.doc_id for row in retained_rows if "footer" in (row.text or "")] == [
        100
    ]
    assert (
        all(row.n_chars == len(row.text or "") for row in retained_rows)
        and [row.doc_id for row in retained_rows].count(9004) == 1
    )
    pieces = unpack_sequences(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
    encoded = [
        (
            row.doc_id,
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0],
        )
        for row in retained_rows
    ]
    actual, expected = (
        Counter((doc_id, token) for doc_id, ids in records for token in ids)
        for records in (pieces, encoded)
    )
    assert actual == expected


def test_failed_run_resumes_and_sequences_decode_to_retained_texts(
    spark, tmp_path, monkeypatch, tokenizer
):
    data_dir = write_tables(spark, tmp_path / "in", CLEAN_DOCUMENTS[:30])
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *args: 1 / 0) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.run(spark, data_dir, str(tmp_path))

    pieces = unpack_sequences(
        spark.read.parquet(f"{tmp_path}/pipeline/best_fit_packing")
    )
    expected = [
        CLEAN_DOCUMENTS[0],
        *[(doc_id, text.split("\n")[0]) for doc_id, text in CLEAN_DOCUMENTS[1:30]],
    ]
    assert (
        sorted((doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in pieces)
        == expected
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(
            spark,
            write_tables(spark, tmp_path / "other", CLEAN_DOCUMENTS[:1]),
            str(tmp_path),
        )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_non_numeric_length_column_is_unchanged(spark, tmp_path):
    docs_df = make_df(
        spark,
        [(1, "a b c", "many"), (2, "a b c\nd e f", "more")],
        "doc_id long, text string, n_chars string",
    )
    deduplicated_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert sort_rows(deduplicated_df.select("text", "n_chars")) == [
        ("a b c", "many"),
        ("d e f", "more"),
    ]
