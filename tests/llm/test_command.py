"""Test the corpus command-line interface."""

from __future__ import annotations

from chartverse.llm.__main__ import main
from tests.llm.corpus import stored


def test_runs_query_by_name_and_writes_output(spark, sample_dir, tmp_path):
    main(
        ["license_scan", sample_dir, "--output", str(tmp_path / "licenses.parquet")],
        spark,
    )
    assert len(stored(str(tmp_path), "licenses")) == len(
        stored(sample_dir, "documents")
    )
