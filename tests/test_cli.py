"""End-to-end CLI tests, from ingesting JSON Lines files to serving results."""

from itertools import count

import pytest

from tests.comparison import assert_matches_sql, run_sql
from tillhouse.cli import main
from tillhouse.events import FEEDS
from tillhouse.functions.wire import DECODED_MESSAGES_SQL
from tillhouse.jobs import BRONZE_STREAMS, BUS_STREAMS
from tillhouse.plans import audits, corrections, erasure, errors, purchases, serving
from tillhouse.sources.datasets import read_table
from tillhouse.storage.table import Table
from tillhouse.streaming import customers, final_windows, gold, ingest, monitors
from tillhouse.streaming import purchases as purchase_streams


@pytest.fixture
def command(lake):
    return lambda *args: main(
        [*map(str, args), "--root", lake.root, "--schema-prefix", lake.schema_prefix]
    )


@pytest.fixture
def result(spark, command, tmp_path):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""
    output_ids = count()

    def run(*args):
        output_dir = str(tmp_path / f"output-{next(output_ids)}")
        command(*args, "--output", output_dir)
        return spark.read.parquet(output_dir)

    return run


def test_run_serving_and_maintenance_commands(
    spark, awkward_dir, lake, command, result, tmp_path, capsys
):
    outbox = read_table(spark, awkward_dir, "outbox_records")
    for _ in range(2):
        main(["publish", awkward_dir, "json-lines", str(tmp_path / "landing")])
        command("run", "json-lines", tmp_path / "landing")
    rollup_before = result("rollup")
    command("compact", "bronze", "logs")
    command("backfill", "logs", "2024-01-01", "2024-02-29")
    command("export", tmp_path / "export")
    command("superseded", "bronze", "logs", "--hours", 0)

    enriched = spark.table(f"{lake.schema('gold')}.enriched")
    single_day_logs = result("dates", "logs", "2024-01-14", "2024-01-14")
    assert set(rollup_before.collect()) == set(result("rollup").collect())
    assert (
        result("customer", 7).count() == enriched.filter("customer_id = 7").count() > 0
    )
    assert (
        single_day_logs.count()
        == 2 * outbox.filter("log_entry.log_date = '2024-01-14'").count()
        > 0
    )
    assert spark.read.json(str(tmp_path / "export")).count() == enriched.count()
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_bus_ingestion_continues_after_historical_load(
    spark, awkward_dir, lake, command, result
):
    command("load", awkward_dir)
    command("run", "capture", f"{awkward_dir}/bus_messages.parquet")
    with pytest.raises(ValueError, match="fed by a stream"):
        command("load", awkward_dir)

    def with_bus_messages(sql):
        ctes = (
            f"raw_{feed.name} AS (FROM main.raw_{feed.name} "
            f"UNION ALL BY NAME SELECT {', '.join(feed.columns)} FROM ({DECODED_MESSAGES_SQL}))"
            for feed in FEEDS
        )
        return f"WITH {', '.join(ctes)} FROM ({sql})"

    assert_matches_sql(
        result("rollup"), with_bus_messages(serving.CUSTOMER_ROLLUP_SQL), awkward_dir
    )
    assert_matches_sql(
        result("report", "fanout"), with_bus_messages(audits.FANOUT_SQL), awkward_dir
    )
    assert result("verify", "transactions").isEmpty()
    assert lake.table("bronze", "logs").read().filter("landed_at IS NULL").isEmpty()
    backlogs = {
        (row.stream.partition("_")[0], row.backlog_rows)
        for row in result("status").collect()
    }
    assert backlogs == {("bronze", None), ("silver", 0), ("gold", 0)}


def test_repeated_load_is_idempotent_for_bronze_streams(awkward_dir, command, result):
    expected = {
        "conformed": gold.CONFORMED_SQL,
        "final-windows": final_windows.FINAL_WINDOWS_SQL,
        "left-out": final_windows.STATUS_COUNTS_SQL,
        "sessions": customers.SESSIONS_SQL,
        "sliding-revenue": purchase_streams.SLIDING_REVENUE_SQL,
        "unlogged": purchase_streams.UNLOGGED_SQL,
        "error-rates": errors.ERROR_RATES_SQL,
        "heavy-customers": monitors.LOG_ROWS_PER_CUSTOMER_SQL,
    }
    for _ in range(2):
        command("load", awkward_dir)
    for name in BRONZE_STREAMS:
        df = result("follow", name).drop("window_date", "window_month", "event_date")
        assert_matches_sql(df, expected[name], awkward_dir)


def test_new_stream_rejects_table_with_missing_early_versions(
    awkward_dir, command, monkeypatch
):
    command("load", awkward_dir)
    monkeypatch.setattr(Table, "has_all_versions", lambda _: False)
    with pytest.raises(ValueError, match="would miss their rows"):
        command("follow", "sessions")


def test_bus_streams_match_reference_sql(awkward_dir, result):
    expected = {
        "quarantine": ingest.QUARANTINE_SQL,
        "unique-messages": ingest.UNIQUE_MESSAGES_SQL,
        "preview": ingest.LIVE_PREVIEW_SQL,
        "progress": monitors.PARTITION_PROGRESS_SQL,
    }
    for name in BUS_STREAMS:
        df = result("watch", name, "capture", f"{awkward_dir}/bus_messages.parquet")
        assert_matches_sql(
            df.select(run_sql(expected[name], awkward_dir).column_names),
            expected[name],
            awkward_dir,
        )


def test_corrections_are_merged_into_a_copy_of_bronze(awkward_dir, command, result):
    command("load", awkward_dir)
    for _ in range(2):
        command("correct", awkward_dir, "--buckets", 4)
    merged = result("show", *corrections.CORRECTED_TRANSACTIONS).drop("bucket_of_4")
    assert_matches_sql(merged, corrections.MERGED_TRANSACTIONS_SQL, awkward_dir)


def test_erase_archive_and_profile_commands(
    spark, awkward_dir, lake, command, result, capsys
):
    command("load", awkward_dir)
    assert_matches_sql(
        result("erase", 29, 100), erasure.ERASED_ROW_COUNTS_SQL, awkward_dir
    )
    assert (
        f"{lake.root}/gold/enriched/table_version=0000000001" in capsys.readouterr().out
    )
    command("archive", "logs", "1969-01-01", "2024-01-14")
    date_profile = (
        result("profile", "bronze", "logs").filter("column_name = 'log_date'").first()
    )
    published = spark.table(f"{lake.schema('published')}.bronze_logs")
    assert (date_profile.distinct_count, date_profile.row_count) == (
        1,
        published.count(),
    )


def test_jobs_are_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert "top_customers_per_day: Rank the customers" in capsys.readouterr().out
    main(["job", "top_customers_per_day", small_dir, "--output", str(tmp_path / "top")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top")), purchases.TOP_SPENDERS_SQL, small_dir
    )
