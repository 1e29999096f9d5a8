"""Tests for the training-data operators' CLI."""

import pytest
from pyspark.errors import AnalysisException

from payatlas.llm.__main__ import main
from tests.llm.support import documents


def test_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    docs = documents(spark, [(1, "Released under the MIT License."), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "out")
    args = ["document_licenses", "--data", str(tmp_path), "--out", output_path]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    result = spark.read.parquet(output_path).select("doc_id", "licenses")
    assert dict(result.collect()) == {1: ["MIT"], 2: []}
