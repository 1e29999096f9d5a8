"""End-to-end tests for the corpus pipeline. The credential in the test data is fake."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from payatlas.llm.queries import WORD_TOKENIZER
from payatlas.llm.scratch import store
from payatlas.llm.tokens import pack_ids, resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_labelled_documents,
    make_text,
)

SHARED_PASSAGE = make_text(100, 60)
CLEAN_TEXTS = {i: make_text(i, 200) for i in range(20)} | {
    20: f"{make_text(20, 90)} {SHARED_PASSAGE} end"
}
CLEAN_TEXTS |= {None: make_text(21, 30), 22: make_text(22, 5000)}
DIRTY_TEXTS = {
    30: None,
    31: "",
    32: "123 456",
    33: f"{CLEAN_TEXTS[1]} more",
    34: f"{make_text(34, 90)} {SHARED_PASSAGE} tail",
    35: SHARED_PASSAGE,
    36: f"{make_text(36, 20)} password=made0up0value {make_text(37, 20)}",
}


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        (doc_id, text, "xx" if doc_id else None)
        for doc_id, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
    ]
    docs = make_labelled_documents(spark, rows + rows[:3])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumns({"removed_bytes": F.lit(-1), "n_secrets": F.lit(-1)})
    dirty_ids_by_stage, input_dtypes = [], docs.dtypes
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = store(stage(spark, docs, ""), name)
        output_rows = docs.collect()
        texts = {row.doc_id: row.text for row in output_rows}
        assert docs.dtypes == input_dtypes and CLEAN_TEXTS.items() <= texts.items()
        assert all(
            row[3:] == (*CONFLICTING_COLUMN_NAMES, len(row.text), -1, -1)
            for row in output_rows
        )
        dirty_ids_by_stage.append(sorted(texts.keys() - CLEAN_TEXTS.keys()))
    assert dirty_ids_by_stage == [[33, 34, 35, 36], [34, 35, 36], [34, 36], [34, 36]]
    assert len(output_rows) == len(texts)
    assert texts[34] == f"{make_text(34, 90)} tail"
    assert texts[36] == DIRTY_TEXTS[36].replace("made0up0value", "[SECRET]")

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    pieces = pack(spark, docs, "").orderBy("piece").collect()
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert b"".join(row.ids for row in pieces if row.doc_id == doc_id) == pack_ids(
            ids
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_labelled_documents(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_restart_resumes_from_checkpoint_after_write_failure(
    spark, tmp_path, monkeypatch
):
    spark.range(4).write.parquet(str(tmp_path / "documents.parquet"))
    id_exprs = iter([F.raise_error("stopped midway").cast("long"), F.col("id") * 10])
    first_stage = Mock(side_effect=lambda spark, docs, sf_dir: docs.filter("id > 1"))
    second_stage = Mock(
        side_effect=lambda spark, docs, sf_dir: docs.withColumn("id", next(id_exprs))
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    folders = str(tmp_path), str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped midway"):
        corpus_pipeline.run_with_checkpoints(spark, *folders)
    for _ in range(2):
        assert sorted(
            corpus_pipeline.run_with_checkpoints(spark, *folders).collect()
        ) == [(20,), (30,)]
    assert (first_stage.call_count, second_stage.call_count) == (1, 2)
