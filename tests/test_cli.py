"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import pyarrow.parquet as pq

from quietwire.__main__ import jobs, main


def test_list_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "moderate_batch" in listed and "write_dedup_message_log" not in listed
    assert {"moderate_batch", "decode_messages", "moderate_stream"} <= set(jobs())
    out = tmp_path / "counts"
    assert main(["run", "reject_counts", "--data", small_dir, "--output", str(out)]) == 0
    rows = pq.read_table(str(out)).to_pylist()
    assert sum(r["records"] for r in rows) == spark.read.parquet(f"{small_dir}/message_log.parquet").select("seq").distinct().count()
