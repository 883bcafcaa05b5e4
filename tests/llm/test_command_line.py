"""Tests for running a corpus operator from the command line."""

from pathlib import Path

from tallyhouse.llm import __main__ as command_line
from tests.helpers import read_dataset_rows


def test_job_writes_output_and_cleans_up_checkpoints(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    data_dir = data_root / "sf0.001"
    checkpoints_before = set(checkpoint_dir.iterdir())
    command_line.main(
        ["near-duplicates", str(data_dir), str(tmp_path / "groups.parquet")]
    )
    output_rows = read_dataset_rows(tmp_path, "groups")
    input_rows = read_dataset_rows(data_dir, "documents")
    assert sorted(row["doc_id"] for row in output_rows) == sorted(
        row["doc_id"] for row in input_rows
    )
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
