"""Tests for streaming claim files from disk, covering inbox formats and in-place overwrites."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from refillbook.sources import changing_files
from refillbook.sources.changing_files import ChangingFilesReader
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.inbox import InboxStream
from refillbook.streaming.rewrites import RewriteStream
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    make_lookups,
    receipt,
    fail_on_nth_call,
    write_file,
)


def claims(*names):
    visits = [
        [receipt(name), "SH,1,1", "CZ,1,,4300402,1,7", "IY,1,610000001,1"]
        for name in names
    ]
    return "\r\n".join([*sum(visits, []), f"GO,{len(names)}"])


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "受付 100%"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def overwrite(inbox):
    """Return a claim file writer that advances the modification time by one second per call."""
    mtimes = count(1_500_000_000)

    def write_claim_file(subdir, content):
        os.utime(write_file(inbox / subdir / "CLAIMS.CYO", content), (0, next(mtimes)))

    return write_claim_file


def test_each_file_version_is_logged_once_and_replaces_previous_rows(
    spark, inbox, overwrite, output, monkeypatch
):
    def run_stream():
        job = RewriteStream(spark, output, *make_lookups(spark))
        job.catch_up(str(inbox))
        return job

    assert run_stream().result().isEmpty()
    overwrite("7/tokyo", claims("架空", "P2", "P2"))
    overwrite("8/national", claims("P3"))
    overwrite("8/draft", claims("P9"))
    initial_partitions = run_stream().schedule.partitions.values()

    # Fail the job between its two writes, then overwrite the file again before the restart.
    overwrite("7/tokyo", claims("架空", "P2", "P4"))
    fail_on_nth_call(monkeypatch, BatchLog, "publish")
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_stream()
    overwrite("7/tokyo", claims("架空", "P2", "P4"))
    overwrite("9/tokyo", "")
    job = run_stream()
    assert (
        sum(paths in initial_partitions for paths in job.schedule.partitions.values())
        == 1
    )
    assert job.schedule.read().count() == 4

    overwrite("8/national", "")
    job = run_stream()
    assert [row[1:] for row in sorted(job.result().collect())] == [
        ("7", "tokyo", 1, "created", 3, 3, 0),
        ("8", "national", 1, "created", 1, 1, 0),
        ("7", "tokyo", 2, "rewritten", 3, 1, 1),
        ("7", "tokyo", 3, "unchanged", 3, 0, 0),
        ("9", "tokyo", 1, "empty", 0, 0, 0),
        ("8", "national", 2, "empty", 0, 0, 1),
    ]
    schedule_df = job.schedule.read().select("version_no", "person_name")
    assert to_multiset(schedule_df) == to_multiset([(3, "架空"), (3, "P2"), (3, "P4")])


def test_file_overwritten_before_read_is_deferred_to_next_batch(inbox, overwrite):
    reader = ChangingFilesReader({"path": f"file:{inbox}"})

    def read_contents(start, end):
        return [
            row[-1]
            for partition in reader.partitions(start, end)
            for row in reader.read(partition)
        ]

    overwrite("a", "first")
    overwrite("b", "other")
    overwrite(".partial", "hidden")
    offset = reader.latestOffset()
    overwrite("a", "again")
    assert read_contents(reader.initialOffset(), offset) == [b"other"]
    assert read_contents(offset, reader.latestOffset()) == [b"again"]


def test_latest_offset_excludes_file_still_being_written(inbox, monkeypatch):
    write_file(inbox / "done", "whole")
    write_file(inbox / "busy", "half")
    monkeypatch.setattr(
        changing_files.time, "sleep", lambda _: write_file(inbox / "busy", "whole")
    )
    reader = ChangingFilesReader({"path": f"file:{inbox}", "settleSeconds": "60"})
    assert list(reader.latestOffset()) == ["done"]


@pytest.mark.parametrize("inbox_format", ["files", "rewritten", "table"])
def test_stream_started_on_empty_inbox_reads_only_configured_format(
    spark, inbox, overwrite, output, inbox_format
):
    job = InboxStream(spark, output, *make_lookups(spark), inbox_format=inbox_format)
    query = job.start(str(inbox), processingTime="1 hour")
    while not query.recentProgress and "Waiting" not in query.status["message"]:
        query.awaitTermination(0.1)
    query.stop()

    upload = (1, "inbox/tokyo/CLAIMS.CYO", claims("in a table").encode())
    pq.write_table(make_arrow_table([upload], "claim_uploads"), inbox / "0.parquet")
    overwrite("7/tokyo", claims("in a file"))
    job.catch_up(str(inbox))

    expected = "in a table" if inbox_format == "table" else "in a file"
    assert to_multiset(job.schedule.rows().select("person_name")) == to_multiset(
        [(expected,)]
    )


def test_rejects_unknown_inbox_format(spark, output):
    with pytest.raises(ValueError, match="format is one of"):
        InboxStream(spark, output, *make_lookups(spark), inbox_format="guess")
