"""End-to-end CLI tests that read and write files on disk."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from refillbook import cli
from tests.helpers import CLAIM_FILE, MASTER_FILE, read_csv_parts, write_file


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_daily_run_excludes_previously_loaded_rows_from_new_rows(run, tmp_path):
    write_file(tmp_path / "claims/tokyo/CLAIMS.CYO", "\r\n".join(CLAIM_FILE))
    options = {
        "claims": tmp_path / "claims",
        "master": write_file(tmp_path / "master.csv", MASTER_FILE),
        "holidays": write_file(tmp_path / "holidays.csv", "2018/4/30\n"),
        "store": tmp_path / "store",
        "output": tmp_path / "daily",
    }
    assert run("store-create", store=options["store"]) == {"item_count": 0}

    first = run(
        "daily", lists=write_file(tmp_path / "sheet.csv", "titles\n"), **options
    )
    second = run("daily", lists=f"{first['folder']}/new_rows_csv", **options)

    assert (first["new_rows"], second["new_rows"], second["rejected_rows"]) == (7, 0, 2)
    assert read_csv_parts(f"{second['folder']}/new_rows_csv")[1] == []
    page = run("store-page", store=options["store"], page_size=1)
    assert page == {"resume_key": ["2018/04/02P1H1DrugA67.50", "2018/05/01"]}


def test_query_command_runs_query_by_name(spark, run, small_dir, output):
    run("query", name="store_count", tables=small_dir, rows_to=output)
    assert spark.read.parquet(output).first().item_count > 0
    with pytest.raises(ValueError, match="claims_flatten"):
        run("query", name="no_such_query", tables=small_dir)


def test_stream_command_ingests_available_files(
    spark, run, small_dir, tmp_path, output
):
    options = {
        "inbox": tmp_path / "inbox",
        "state": tmp_path / "state",
        "state_partitions": 1,
    }
    options["inbox"].mkdir()
    assert not run("stream-intake", **options)["has_result"]
    lines_path = shutil.copy(f"{small_dir}/claim_lines.parquet", options["inbox"])
    assert run("stream-intake", **options, rows_to=output)["has_result"]
    ingested_count = sum(row.line_count for row in spark.read.parquet(output).collect())
    assert ingested_count == spark.read.parquet(str(lines_path)).count()


def test_missing_store_exits_with_error_message(run, output):
    with pytest.raises(SystemExit, match="no table at"):
        run("store-count", store=output)


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.STREAMS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--rows-to" in capsys.readouterr().out


def test_event_time_command_flushes_state_at_end_of_stream(run, small_dir, tmp_path):
    options = {
        "inbox": tmp_path / "inbox",
        "state": tmp_path / "state",
        "state_partitions": 2,
    }
    options["inbox"].mkdir()
    shutil.copy(f"{small_dir}/claim_lines.parquet", options["inbox"])
    assert run("stream-sessions", **options)["state_rows"] > 0
    report = run("stream-sessions", **options, until="end", batch_bytes=1000)
    assert (report["has_result"], report["state_rows"], report["dropped_rows"]) == (
        True,
        0,
        0,
    )


def test_person_days_lookup_requires_published_store(run, small_dir, tmp_path, output):
    items_path = f"{small_dir}/schedule_store.parquet"
    store_path = tmp_path / "store"
    item_count = run("store-create", store=store_path, items=items_path)["item_count"]
    with pytest.raises(SystemExit, match="publish the store"):
        run("store-person-days", store=store_path, asked=items_path, output=output)
    assert run("store-publish", store=store_path, name="bookings", buckets=2)[
        "tables"
    ] == [
        "bookings",
        "bookings_by_day",
    ]
    report = run("store-person-days", store=store_path, asked=items_path, output=output)
    assert 0.9 * item_count < report["stored"] <= report["answers"] == item_count
    statement = "SELECT count(*) FROM bookings"
    run("store-sql", store=store_path, statement=statement, rows_to=tmp_path / "count")
    assert pq.read_table(tmp_path / "count").column(0).to_pylist() == [item_count]
