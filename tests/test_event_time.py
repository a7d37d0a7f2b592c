"""Test the output and emission timing of event-time jobs, restarting them for each delivery."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from refillbook.session import session_options
from refillbook.sources.tables import SCHEMAS
from refillbook.streaming.event_time import (
    END_OF_STREAM,
    microseconds_to_timestamp,
    microseconds,
)
from refillbook.streaming.followup import FollowupStream
from refillbook.streaming.payers import PayerStream
from refillbook.streaming.sessions import SessionStream
from tests.helpers import Stop, make_arrow_table, to_multiset

RELEASED_LINES_SCHEMA = SCHEMAS["claim_lines"] + ", released_at timestamp_ntz"
ONE_MICROSECOND = timedelta.resolution


def at(hours):
    return datetime(2019, 5, 1) + timedelta(hours=hours)


def line(pharmacy_id, received_at, file_id=1, payer="tokyo", released_at=None):
    return file_id, 1, pharmacy_id, payer, received_at, "text", released_at


@pytest.fixture
def put(tmp_path):
    """Return a function that writes rows to a new Parquet file in the named directory."""
    file_counter = count()

    def write_rows(dir_name, rows, schema):
        target_dir = tmp_path / dir_name
        target_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema),
                target_dir / f"{next(file_counter)}.parquet",
            )
        return str(target_dir)

    return write_rows


@pytest.fixture
def stream(spark, put, output):
    """Return a factory for functions that ingest lines with a fresh job and return that job.

    With ``crash``, the job fails on two batches after applying them but before Spark commits
    them to the checkpoint, so both are replayed on restart.
    """

    def make_runner(job_class, **options):
        crashed_batch_ids, options = set(), options | {"state_partitions": 2}

        class CrashingJob(job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                if batch_id not in crashed_batch_ids and len(crashed_batch_ids) < 2:
                    crashed_batch_ids.add(batch_id)
                    raise Stop("after the batch")

        def ingest(*lines, until=None, crash=False):
            inbox = put("inbox", lines, RELEASED_LINES_SCHEMA)
            while True:
                job = (CrashingJob if crash else job_class)(spark, output, **options)
                try:
                    job.catch_up(inbox, until=until)
                    return job
                except StreamingQueryException as error:
                    assert "after the batch" in str(error)

        return ingest

    return make_runner


def test_microsecond_conversion_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2019, 3, 31, 2, 30, 0, 1)
    with session_options(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        df = spark.sql(f"SELECT TIMESTAMP_NTZ '{dst_gap_time}' AS time")
        row = df.select(
            microseconds("time"), microseconds_to_timestamp(microseconds("time"))
        ).first()
    assert row == (
        (dst_gap_time - datetime(1970, 1, 1)) // ONE_MICROSECOND,
        dst_gap_time,
    )


def test_session_is_emitted_once_and_evicted_after_watermark_passes(stream):
    ingest = stream(SessionStream)
    job = ingest(
        line(1, at(0)),
        line(2, at(0)),
        line(2, at(0.5) + ONE_MICROSECOND),
        line(3, at(24.5)),
    )
    assert job.sessions.rows().isEmpty() and job.state_rows == 4

    on_time_line = line(1, at(0.5), file_id=2, released_at=at(24.5))
    late_line = line(1, at(0.75), released_at=at(24.75) + ONE_MICROSECOND)
    job = ingest(on_time_line, late_line, line(3, at(25)), line(4, at(30)), crash=True)
    assert to_multiset(job.result()) == to_multiset(
        [
            (1, "session", at(0), at(0.5), 2, 2),
            (1, "late", at(0.75), at(0.75), 1, 1),
            (2, "session", at(0), at(0), 1, 1),
            (2, "session", at(0.5) + ONE_MICROSECOND, at(0.5) + ONE_MICROSECOND, 1, 1),
        ]
    )
    assert (
        to_multiset(job.late_lines.rows()) == to_multiset([late_line])
        and job.state_rows == 2
    )

    job = ingest(line(5, at(1)), until=at(50))
    assert (job.sessions.rows().count(), job.state_rows, job.dropped_rows) == (4, 1, 1)
    job = ingest(until=END_OF_STREAM)
    assert (job.sessions.rows().count(), job.state_rows) == (5, 0)


def test_delivery_is_marked_missed_once_after_both_streams_pass_deadline(stream, put):
    def write_exports(*exports):
        rows = [
            (list_id, row_no, *rest) for list_id, *rest in exports for row_no in (1, 2)
        ]
        return put("lists", rows, "longterm_list")

    def collect_statuses(job):
        return [tuple(row) for row in sorted(job.result().drop("file_id").collect())]

    ingest = stream(FollowupStream, lists=write_exports(), wait_hours=48)
    first_lines = [line(1, at(1)), line(2, at(1)), line(2, at(9)), line(3, at(1))]
    job = ingest(*first_lines, line(3, at(24)), line(4, at(100)))
    assert {row[-1] for row in collect_statuses(job)} == {"pending"}

    write_exports((1, 2, at(1) - ONE_MICROSECOND), (2, 3, at(24)), (3, 1, at(49)))
    assert ingest().missed.rows().isEmpty()
    write_exports((3, 1, at(49)), (4, 2, at(49) + ONE_MICROSECOND), (5, 3, at(49.05)))
    assert to_multiset(ingest(crash=True).missed.rows()) == to_multiset(
        [(2, 1, at(1), at(49))]
    )

    write_exports((6, 5, at(148)))
    job = ingest(until=END_OF_STREAM)
    assert collect_statuses(job) == [
        (1, at(1), 1, at(49), "exported"),
        (2, at(1), 0, None, "missed"),
        (3, at(1), 1, at(24), "exported"),
        (3, at(24), 2, at(24), "exported"),
        (4, at(100), 0, None, "pending"),
    ]
    assert (job.missed.rows().count(), job.state_rows) == (1, 0)


def test_timer_emits_one_alert_without_further_pharmacy_events(stream):
    def collect_alerts(job):
        return to_multiset(job.result().drop("month_start"))

    ingest = stream(PayerStream)
    first_lines = [line(1, at(0)), line(2, at(0), payer="national"), line(3, at(0))]
    job = ingest(*first_lines, line(1, at(120)), line(1, at(500), payer="Tokyo"))
    assert collect_alerts(job) == {} and job.state_rows == 3

    job = ingest(line(3, at(120), payer="national"), line(4, at(121)), crash=True)
    expected = [(1, "national", at(0), at(120)), (2, "tokyo", at(0), at(120))]
    assert collect_alerts(job) == to_multiset((*alert, None) for alert in expected)

    job = ingest(line(2, at(130)), line(2, at(131)), line(3, at(132)), until=at(300))
    expected = [
        (*expected[0], None),
        (*expected[1], at(130)),
        (4, "national", at(121), at(241), None),
    ]
    assert collect_alerts(job) == to_multiset(expected)

    assert ingest(line(1, at(800), payer="national"), line(5, at(920))).state_rows == 2
    job = ingest(until=END_OF_STREAM)
    assert collect_alerts(job) == to_multiset(expected) and job.state_rows == 0
