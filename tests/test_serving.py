"""Tests for serving, catalog and maintenance jobs whose output partly depends on the physical data layout."""

import json
from collections import defaultdict
from datetime import date
from pathlib import Path

from tests.comparison import assert_matches_sql, collect_rows, run_sql
from tests.samples import utc
from tillhouse.events import LOGS, TRANSACTIONS
from tillhouse.plans import gold, history, layers, maintenance, serving, silver
from tillhouse.sources.datasets import read_history, read_table
from tillhouse.storage import catalog
from tillhouse.storage.scratch import new_scratch_path

DOCUMENT_KEYS = (
    "customerID customerEmail customerFirstName customerLastName lastTransactionDate "
    "total_amount transaction_count log_count post_count"
).split()


def test_any_value_returns_values_from_each_customers_gold_rows(spark, awkward_dir):
    values_by_customer = defaultdict(set)
    for row in run_sql(gold.GOLD_SQL, awkward_dir).to_pylist():
        values_by_customer[row["customer_id"]].update(row.items())
    actual_rows = collect_rows(serving.serve_customer_any_value(spark, awkward_dir))
    assert sorted(row["customer_id"] for row in actual_rows) == sorted(
        values_by_customer
    )
    assert all(
        set(row.items()) <= values_by_customer[row["customer_id"]]
        for row in actual_rows
    )


def test_json_documents_round_trip_to_source_rows(spark, awkward_dir):
    result = serving.serve_gold_json(spark, awkward_dir)
    assert_matches_sql(result.drop("document"), gold.GOLD_SQL, awkward_dir)
    for *values, document in result.collect():
        values = [
            value.isoformat() if isinstance(value, date) else value for value in values
        ]
        assert json.loads(document) == dict(zip(DOCUMENT_KEYS, values, strict=True))


def test_catalog_lists_and_resolves_medallion_tables(spark, awkward_dir, small_dir):
    listing = layers.catalog_register_layers(spark, awkward_dir)
    assert_matches_sql(
        listing.drop("location"), layers.LAYER_ROW_COUNTS_SQL, awkward_dir
    )
    assert listing.select("location").distinct().count() == 7

    matches = (
        layers.catalog_find_table(spark, small_dir)
        .filter("is_external")
        .drop("is_external", "location")
    )
    assert_matches_sql(
        matches,
        f"FROM ({layers.LAYER_ROW_COUNTS_SQL}) WHERE table_name = 'transactions'",
        small_dir,
    )
    assert (
        spark.table("gold.enriched").count()
        == listing.filter("schema_name = 'gold'").first().row_count
    )
    assert catalog.describe_table(spark, "silver.logs").location.startswith(
        spark.catalog.getDatabase("silver").locationUri
    )


def test_rerun_with_same_root_reuses_tables(spark, awkward_dir):
    root, runs = new_scratch_path(spark, "lake"), []
    for _ in range(2):
        listing = layers.catalog_register_layers(spark, awkward_dir, root).collect()
        runs.append((listing, sorted(spark.table("gold.enriched").inputFiles())))
    assert runs[0] == runs[1]
    assert (
        "table_version"
        not in spark.table("gold.enriched").columns + spark.table("silver.logs").columns
    )


def test_lakehouse_setup_is_idempotent(spark, awkward_dir, lake):
    listings = []
    for _ in range(2):
        layers.set_up_lakehouse(lake, read_history(spark, awkward_dir))
        entries = [
            catalog.describe_table(spark, lake.table(*name).name)
            for name in layers.MEDALLION_TABLES
        ]
        listings.append(layers.list_catalog_entries(spark, entries).collect())
    assert listings[0] == listings[1]


def test_silver_storage_listing_counts_aggregated_rows(spark, awkward_dir):
    listing = layers.silver_storage_listing(spark, awkward_dir).filter(
        "file_count > 0 AND total_bytes > 0"
    )
    sql = f"SELECT table_name, row_count FROM ({layers.LAYER_ROW_COUNTS_SQL}) WHERE schema_name = 'silver'"
    assert_matches_sql(listing.select("table_name", "row_count"), sql, awkward_dir)


def test_storage_stats_exclude_superseded_files(spark, awkward_dir, lake):
    for _ in range(2):
        table = layers.store_silver(
            lake, LOGS, read_table(spark, awkward_dir, "raw_logs")
        )
    files = list(
        Path(lake.folder("silver", "logs")).glob("table_version=*2/*/*/*.parquet")
    )
    [stats] = layers.list_storage_stats({"logs": table}).collect()
    assert (stats.file_count, stats.total_bytes) == (
        len(files),
        sum(file.stat().st_size for file in files),
    )


def test_compaction_leaves_one_file_per_small_partition(spark, awkward_dir):
    report = maintenance.compact_bronze_partitions(spark, awkward_dir)
    assert_matches_sql(
        report.drop("files_before", "files_after"),
        maintenance.LOGS_PER_DATE_SQL,
        awkward_dir,
    )
    assert {(row.files_before, row.files_after) for row in report.collect()} == {(4, 1)}


def test_compaction_job_makes_four_appends_despite_skewed_arrival_times(spark, dataset):
    logs = [{"landed_at": min(i, 400)} for i in range(1000)]
    [report] = maintenance.compact_bronze_partitions(
        spark, dataset(raw_logs=logs)
    ).collect()
    assert (report.row_count, report.files_before, report.files_after) == (1000, 4, 1)


def test_date_range_reads_only_matching_partitions(spark, awkward_dir):
    files = serving.serve_transactions_date_range(spark, awkward_dir).inputFiles()
    assert {Path(file).parent.name.partition("=")[2] for file in files} == {
        "2023-11-14",
        "2024-01-14",
    }


def test_backfill_clears_dates_missing_from_bronze(spark, awkward_dir, lake):
    logs = read_table(spark, awkward_dir, "raw_logs")
    table = layers.store_silver(lake, LOGS, logs)
    for _ in range(2):
        history.backfill(
            table, LOGS, logs.limit(0), date(2024, 1, 29), date(2024, 1, 31)
        )
    sql = f"FROM ({silver.SILVER_LOGS_SQL}) WHERE window_start::DATE NOT BETWEEN '2024-01-29' AND '2024-01-31'"
    assert_matches_sql(table.read().drop(*silver.METADATA_COLUMNS), sql, awkward_dir)


def test_duplicate_versions_do_not_change_snapshot(spark, awkward_dir, lake):
    changes = history.write_versions(
        lake, TRANSACTIONS, read_table(spark, awkward_dir, "raw_transactions")
    )
    changes.append(changes.read())
    snapshot = history.get_versions_as_of(changes, TRANSACTIONS, utc("2024-02-01"))
    assert_matches_sql(snapshot, history.TRANSACTIONS_AS_OF_SQL, awkward_dir)


def test_stale_days_are_detected_and_repaired_by_backfill(spark, dataset, lake):
    def purchase(day, amount, customer=None):
        return {
            "customer_id": customer,
            "transaction_id": 1,
            "amount": amount,
            "event_time": utc(f"2024-01-0{day}"),
        }

    unchanged = [
        purchase(1, 5.0),
        purchase(1, None, customer=3),
        purchase(2, 5.0, customer=3),
        {"transaction_id": 1},
    ]
    original = [*unchanged, purchase(2, 5.0), purchase(3, None), purchase(4, 5.0)]
    updated = [
        *unchanged,
        purchase(2, 5.25),
        purchase(3, 0.0),
        purchase(3, None, customer=4),
    ]
    raw_rows = [
        row | {"landed_at": landed_at}
        for landed_at, rows in enumerate((original, updated))
        for row in rows
    ]
    transactions = read_table(
        spark, dataset(raw_transactions=raw_rows), "raw_transactions"
    )
    table = layers.store_silver(
        lake, TRANSACTIONS, transactions.filter("unix_micros(landed_at) = 0")
    )
    bronze = transactions.filter("unix_micros(landed_at) = 1")

    stale_days = history.find_stale_days(table.read(), TRANSACTIONS, bronze).collect()
    counts = {day.day: tuple(group_counts) for day, *group_counts in stale_days}
    assert counts == {2: (2, 2, 0, 0, 1), 3: (2, 1, 1, 0, 1), 4: (0, 1, 0, 1, 0)}
    history.backfill(table, TRANSACTIONS, bronze, date(2024, 1, 2), date(2024, 1, 4))
    assert history.find_stale_days(table.read(), TRANSACTIONS, bronze).isEmpty()
