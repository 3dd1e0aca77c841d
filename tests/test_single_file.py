"""Tests for writing a single sorted file from parallel tasks."""

import pytest

from peerlens.sources import single_file
from tests.helpers import capture_plans


@pytest.mark.parametrize("mounted", ["file:", "none:"])
def test_write_lines_merges_range_partitions_into_one_sorted_file(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(single_file, "_MOUNTED", mounted)
    session = spark.newSession()
    path = tmp_path / "new folder" / "lines.csv"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = session.range(999, -1, -1).selectExpr(
        "nullif(id, 0) AS no", "concat('é', id) AS text"
    )
    with capture_plans(spark) as plans:
        single_file.write_lines(lines_df, "no", str(path))
    assert (
        path.read_bytes()
        == "".join(f"é{line_no}\n" for line_no in range(1000)).encode()
    )
    assert spark.read.text(str(path.parent)).count() == 1000
    assert "rangepartitioning" in plans[0] and not any(
        "SinglePartition" in plan for plan in plans
    )
    with pytest.raises(FileExistsError):
        single_file.write_lines(lines_df, "no", str(path))
