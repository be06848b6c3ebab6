"""Writing again to a folder deletes nothing, and readers get the newest output."""

from __future__ import annotations

from pathlib import Path

from ledgerspark.sources.export import read_report, write_report, write_table
from ledgerspark.sources.outputs import new_output, newest_output


def test_newest_complete_output_counts_and_nothing_is_deleted(spark, tmp_path):
    folder = str(tmp_path / "report")
    assert newest_output(spark, folder) is None
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("someone's own file")
    written = [write_table(spark.range(n), folder) for n in range(1, 12)]
    assert newest_output(spark, folder) == written[-1]
    stopped = Path(new_output(spark, folder))  # a write that ended before its last step
    stopped.mkdir()
    (stopped / "part-00000.parquet").write_bytes(b"cut off")
    assert newest_output(spark, folder) == written[-1]
    assert [spark.read.parquet(path).count() for path in written] == list(range(1, 12))
    assert (tmp_path / "report" / "notes.txt").read_text() == "someone's own file"
    last = write_table(spark.range(3), folder)
    assert newest_output(spark, folder) == last


def test_report_is_read_from_its_newest_output(spark, tmp_path):
    folder = str(tmp_path / "report")
    for text in ("first", "second\nline"):
        write_report(spark.createDataFrame([(text, None, "")], "a string, b string, c string"), folder)
    assert [tuple(row) for row in read_report(spark, folder).collect()] == [("second\nline", None, "")]
