"""Tests for streaming jobs across micro-batches: corrections, late data and batch replays."""

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from refillbook.plans.schedule import revision
from refillbook.plans.schedule.revision import ArrivalTable, LandedLines
from refillbook.plans.schedule.rows import SCHEDULE_INPUTS
from refillbook.sources.store import create_working_copy
from refillbook.sources.tables import tables
from refillbook.streaming.aggregates import IntakeStream, OverdueStream
from refillbook.streaming.batch_log import BatchLog, latest_per
from refillbook.streaming.completion import CompletionStream
from refillbook.streaming.inbox import InboxStream
from refillbook.streaming.replay import assign_delivery_by_key, replay
from refillbook.streaming.schedule import DeltaStream, FlattenStream
from refillbook.streaming.store import StoreStream
from refillbook.streaming.usage import UsageStream
from tests.helpers import (
    Stop,
    make_arrow_table,
    to_multiset,
    fetch_definition_rows,
    make_df,
    make_list_row,
    make_lookups,
    receipt,
    record_partition_reads,
    write_file,
)

VISIT = [receipt("P1"), "SH,1,1", "CZ,1,,4300402,1,7", "IY,1,610000001,1"]


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory for functions that run a streaming job on new rows and return the job.

    With ``crash``, the job fails after applying the batch but before Spark commits it, then restarts.
    """
    inbox, file_counter = tmp_path / "inbox", count()
    inbox.mkdir()

    def make_batch_runner(job_cls, *args, **kwargs):
        job_args = (spark, str(tmp_path / "state"), *args)

        class CrashingJob(job_cls):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                raise Stop("after the batch")

        def run_batch(rows, crash=False):
            arrow_table = make_arrow_table(rows, job_cls.input_table)
            pq.write_table(arrow_table, inbox / f"{next(file_counter)}.parquet")
            if crash:
                with pytest.raises(StreamingQueryException, match="after the batch"):
                    CrashingJob(*job_args, **kwargs).catch_up(str(inbox))
            job = job_cls(*job_args, **kwargs)
            job.catch_up(str(inbox))
            return job

        return run_batch

    return make_batch_runner


def lines(raw_lines, day=1, file_id=1):
    numbered_lines = (
        raw_lines if isinstance(raw_lines, dict) else dict(enumerate(raw_lines, 1))
    )
    received_at = datetime(2018, 5, day)
    return [
        (file_id, line_no, 1, "tokyo", received_at, text)
        for line_no, text in numbered_lines.items()
    ]


def test_late_lines_update_and_retract_schedule_rows(spark, stream):
    run_batch = stream(FlattenStream, *make_lookups(spark))

    def update_schedule(raw_lines, **kwargs):
        return to_multiset(
            run_batch(lines(raw_lines), **kwargs)
            .result()
            .select("person_name", "next_date")
        )

    ointment_lines = {
        1: receipt("P1"),
        20: "SH,1,5",
        21: "CZ,1,,4300402,1,3",
        23: "IY,1,610000002,1",
    }
    assert update_schedule(ointment_lines) == to_multiset([("P1", date(2018, 4, 5))])
    assert update_schedule({2: VISIT[1], 3: VISIT[2]}, crash=True) == to_multiset(
        [("P1", date(2018, 4, 9))]
    )
    assert update_schedule({10: receipt("P2")}) == to_multiset(
        [("P2", date(2018, 4, 5))]
    )
    assert update_schedule({22: "SH,2,1"}) == to_multiset([])


@pytest.fixture
def short_strips(monkeypatch):
    monkeypatch.setattr(revision, "_STRIP_LINES", 10)


@pytest.mark.usefixtures("short_strips")
def test_lines_split_across_batches_match_reference_schedule(spark, odd_dir, output):
    claims_df, *lookup_dfs = tables(spark, odd_dir, *SCHEDULE_INPUTS)
    job = FlattenStream(spark, output, *lookup_dfs)
    schedule_df = replay(job, claims_df, assign_delivery_by_key("file_id", "line_no"))
    assert to_multiset(schedule_df) == to_multiset(
        fetch_definition_rows(odd_dir, "claims_flatten")
    )


@pytest.mark.usefixtures("short_strips")
def test_growing_file_is_reprocessed_only_from_last_receipt(spark, output):
    landed_lines = LandedLines(spark, output)
    lines_df = make_df(spark, lines(VISIT * 12), "claim_lines")
    landed_lines.land(
        lines_df.withColumn("arrival", F.expr("(line_no + 1) div 20")), range(3)
    )
    latest_revision = landed_lines.revision(range(2, 3))
    line_ranges_df = (
        latest_revision.views()
        .groupBy("file_id")
        .agg(F.min("line_no"), F.max("line_no"))
    )
    assert to_multiset(line_ranges_df.drop("file_id")) == to_multiset(
        [(37, 38), (37, 48)]
    )
    assert not any("part=0" in path for path in latest_revision.lines.inputFiles())


def test_distant_late_lines_reprocess_only_affected_receipts(spark, output):
    landed_lines = LandedLines(spark, output)
    is_late = F.col("line_no").isin(8, 11_996)
    lines_df = make_df(spark, lines(VISIT * 3000), "claim_lines")
    landed_lines.land(lines_df.withColumn("arrival", is_late.cast("int")), range(2))
    revised_df = landed_lines.revision(range(1, 2)).lines.select("line_no")
    assert to_multiset(revised_df) == to_multiset(
        (n,) for n in [*range(5, 9), *range(11_993, 11_997)]
    )


@pytest.mark.usefixtures("short_strips")
@pytest.mark.parametrize("first_new", [20, 21, 23, 31])
def test_flattening_revision_does_not_scan_earlier_arrivals(spark, output, first_new):
    landed_lines = LandedLines(spark, output)
    is_new = F.col("line_no") >= first_new
    lines_df = make_df(spark, lines(VISIT * 12), "claim_lines")
    landed_lines.land(lines_df.withColumn("arrival", is_new.cast("int")), range(2))
    revised_df = landed_lines.revision(range(1, 2)).lines
    open_receipt_start = max(range(1, first_new, len(VISIT)))
    assert to_multiset(revised_df.select("line_no")) == to_multiset(
        (n,) for n in range(open_receipt_start, 49)
    )
    assert set(revised_df.inputFiles()).isdisjoint(
        landed_lines.lines.read([0]).inputFiles()
    )


@pytest.mark.usefixtures("short_strips")
def test_flatten_stream_handles_empty_batches_duplicates_and_nulls(spark, stream):
    run_batch = stream(FlattenStream, *make_lookups(spark))

    def update_schedule(rows):
        return to_multiset(run_batch(rows).result().select("iy_line", "person_name"))

    # Synthetic receipt with no patient name; it spans three 10-line chunks once complete.
    partial_receipt = {
        1: None,
        8: receipt(""),
        9: VISIT[1],
        11: VISIT[2],
        12: "",
        13: VISIT[3],
    }
    assert update_schedule([]) == to_multiset([])
    assert update_schedule(lines(partial_receipt) * 2) == to_multiset([(13, None)])
    assert update_schedule(
        lines({13: VISIT[3], 14: None, 25: VISIT[3]})
    ) == to_multiset([(13, None), (25, None)])


def test_raw_claim_files_are_classified_once_and_scheduled(spark, tmp_path, output):
    valid_content = "\r\n".join([receipt("架空"), *VISIT[1:], "GO,1"])
    inbox = tmp_path / "in box"
    batches = [
        {
            "1/tokyo": valid_content,
            "2/national": valid_content,
            "3/draft": valid_content,
            "4/tokyo": valid_content[:-4],
        },
        {"5/tokyo": valid_content, "6/tokyo": "\x1a", "7/tokyo": ""},
    ]
    for batch in batches:
        for folder, content in batch.items():
            write_file(inbox / folder / "CLAIMS.CYO", content)
        job = InboxStream(spark, output, *make_lookups(spark))
        job.catch_up(str(inbox))

    file_rows = job.files.rows().orderBy("upload_id").collect()
    assert [row.file_path.split("/")[-3] for row in file_rows] == list("123456")
    expected_statuses = "accepted accepted ignored incomplete repeat empty"
    assert [row.file_status for row in file_rows] == expected_statuses.split()
    assert [row.schedule_rows for row in file_rows] == [1, 1, 0, 0, 0, 0]
    schedule_df = job.schedule.rows().select("payer", "person_name", "next_date")
    assert to_multiset(schedule_df) == to_multiset(
        (payer, "架空", date(2018, 4, 9)) for payer in ("tokyo", "national")
    )


def test_delta_stream_ingests_raw_claim_files_in_bounded_batches(
    spark, tmp_path, output
):
    for folder, name in (("1", "P1"), ("2", "P1"), ("3", "P2")):
        content = "\n".join([receipt(name), *VISIT[1:]])
        write_file(tmp_path / "inbox" / folder / "tokyo/CLAIMS.CYO", content)
    job = DeltaStream(
        spark, output, *make_lookups(spark), make_df(spark, [], "schedule_store")
    )
    job.catch_up(str(tmp_path / "inbox"), batch_bytes=2 * len(content))
    assert to_multiset(job.result().select("person_name")) == to_multiset(
        [("P1",), ("P2",)]
    )
    assert job.emitted.has(1) and not job.emitted.has(2)


def test_person_day_is_emitted_once_across_restarts(spark, stream):
    empty_store_df = make_df(spark, [], "schedule_store")
    run_batch = stream(
        DeltaStream, *make_lookups(spark), empty_store_df, inbox_format="table"
    )

    def make_upload(upload_id, *names):
        raw_lines = [text for name in names for text in (receipt(name), *VISIT[1:])]
        return upload_id, "inbox/tokyo/CLAIMS.CYO", "\n".join(raw_lines).encode()

    run_batch([make_upload(1, "P1", "P1", "")], crash=True)
    emitted_df = run_batch(
        [make_upload(2, "P1", "P2", ""), make_upload(3, "P2")]
    ).result()
    assert to_multiset(emitted_df.select("upload_id", "person_name")) == to_multiset(
        [(1, "P1"), (1, "P1"), (1, None), (2, "P2"), (2, None)]
    )


def test_older_export_does_not_overwrite_newer_export(spark, stream):
    run_batch = stream(
        StoreStream, create_working_copy(make_df(spark, [], "schedule_store"))
    )
    run_batch(
        [make_list_row(5, 1, exp_date="2018/6/5"), make_list_row(5, 2, medicine=None)],
        crash=True,
    )
    job = run_batch([make_list_row(4, 9, exp_date="2018/6/4")])
    assert to_multiset(
        job.result().select("expiry", "list_id", "row_no")
    ) == to_multiset([("2018/06/05", 5, 1)])
    assert to_multiset(
        job.rejected.rows().select("row_no", "bad_fields")
    ) == to_multiset([(2, "medicine")])


def test_intake_counts_late_and_replayed_lines_exactly_once(stream):
    run_batch = stream(IntakeStream)
    run_batch(lines(VISIT, day=30), crash=True)
    metrics_df = run_batch(
        lines({5: "CZ,1", 6: None}, day=1) + lines({7: ""}, day=30)
    ).result()
    assert to_multiset(metrics_df) == to_multiset(
        [
            ("tokyo", date(2018, 5, 30), 5, 1, 1, 0),
            ("tokyo", date(2018, 5, 1), 2, 0, 1, 1),
        ]
    )


def test_later_dispensing_clears_overdue_alert(stream):
    run_batch = stream(OverdueStream)
    export_fields = {"exported_at": datetime(2018, 5, 20, 23)}
    overdue_df = run_batch([make_list_row(2, 1, **export_fields)]).result()
    assert to_multiset(overdue_df.select("days_overdue", "is_expired")) == to_multiset(
        [(19, True)]
    )
    refill_row = make_list_row(
        1, 1, cz_date="2018/5/2", next_date="2018/5/20", **export_fields
    )
    assert run_batch([refill_row], crash=True).result().isEmpty()


def test_file_is_complete_when_all_lines_up_to_trailer_arrive(stream):
    run_batch = stream(CompletionStream)

    def update_progress(raw_lines, day, **kwargs):
        return run_batch(lines(raw_lines, day), **kwargs).result().first()[3:]

    assert update_progress({1: "YK", 4: "CO"}, day=2) == (None, None, None)
    assert update_progress({3: "GO,0"}, day=1, crash=True) == (3, 1, None)
    assert update_progress({2: "RE"}, day=5) == (3, 0, datetime(2018, 5, 5))
    assert update_progress({6: "GO,0"}, day=6) == (6, 1, None)


def test_pending_lines_are_read_only_when_trailer_position_changes(stream, monkeypatch):
    run_batch = stream(CompletionStream)
    partitions_read = record_partition_reads(monkeypatch, "waiting")
    run_batch(lines(VISIT))
    run_batch(
        lines({5: "CO"}) + lines(["YK", "GO,0"], file_id=2) + lines(["YK"], file_id=3)
    )
    assert partitions_read == []
    missing_counts_df = (
        run_batch(lines({2: "GO,0"}, file_id=3))
        .result()
        .select("file_id", "missing_lines")
    )
    assert partitions_read == ["1"] and to_multiset(missing_counts_df) == to_multiset(
        [(1, None), (2, 0), (3, 0)]
    )


def test_usage_counts_each_file_exactly_once(stream):
    run_batch = stream(UsageStream)
    run_batch(lines(VISIT), crash=True)
    windows_df = run_batch(lines(VISIT, file_id=2)).result()
    window_starts = [
        date(2018, 3, 12),
        date(2018, 3, 19),
        date(2018, 3, 26),
        date(2018, 4, 2),
    ]
    assert to_multiset(windows_df) == to_multiset(
        ("610000001", start, 2, 14) for start in window_starts
    )


def test_batch_log_compaction_preserves_rows(spark, output):
    log = BatchLog(spark, output, latest_per(["key"]), max_batches=2)
    for batch_id, key in enumerate("abac"):
        log.append(make_df(spark, [(key, batch_id)], "key string, value int"), batch_id)
    assert to_multiset(log.rows()) == to_multiset([("a", 2), ("b", 1), ("c", 3)])
    assert sorted(log.table.partitions) == ["2", "3"]


def test_incremental_log_compaction_merges_each_entry_once(spark, output):
    log = BatchLog(spark, output, max_batches=1, only_recent=True)
    for batch_id in range(5):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(log.table.partitions) == ["1", "3", "4"]
    assert to_multiset(log.rows()) == to_multiset(spark.range(5))
    assert to_multiset(log.entries(since=3).drop("batch")) == to_multiset(
        spark.range(2, 5)
    )


def test_latest_arrival_can_be_overwritten_after_compacting_earlier_arrivals(
    spark, output
):
    arrival_table = ArrivalTable(spark, output)
    arrival_table.write(spark.range(4).toDF("arrival"), range(4))
    arrival_table.compact(range(3), max_partitions=2)
    arrival_table.write(spark.range(3, 4).toDF("arrival"), [3])
    arrivals_df = arrival_table.read(range(4))
    assert to_multiset(arrivals_df) == to_multiset([(0,), (1,), (2,), (3,)])
    assert {path.split("/")[-2] for path in arrivals_df.inputFiles()} == {
        "part=0",
        "part=3",
    }
