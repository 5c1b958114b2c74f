"""Tests that sketch-based estimates stay within their error bounds."""

from collections import defaultdict

import pytest

from tests.comparison import collect_rows, run_sql
from tests.samples import utc
from tillhouse.plans import customers, purchases
from tillhouse.streaming import monitors


@pytest.fixture
def crowded_dir(dataset):
    """Create a dataset with more distinct customers and amounts than the sketches can represent exactly."""
    days = [utc("2024-01-01"), utc("2024-01-07"), utc("2024-01-08")]
    rows = [
        {"customer_id": n // 2, "event_time": days[n % 3], "amount": n * 7919 % 100_003}
        for n in range(120_000)
    ]
    return dataset(raw_transactions=rows)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "crowded_dir"])
def test_active_customer_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        row["event_date"]: row
        for row in run_sql(customers.EXACT_ACTIVE_CUSTOMERS_SQL, data_dir).to_pylist()
    }
    estimates = collect_rows(customers.approx_active_customers(spark, data_dir))
    assert sorted(row["event_date"] for row in estimates) == sorted(exact)
    for row in estimates:
        for column in ("daily_customers", "weekly_customers"):
            assert row[column] == pytest.approx(
                exact[row["event_date"]][column], rel=0.05
            )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "crowded_dir"])
def test_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    amounts_by_type = defaultdict(list)
    sql = "SELECT lower(trim(transaction_type, ' ')) AS kind, amount FROM raw_transactions WHERE amount IS NOT NULL"
    for row in run_sql(sql, data_dir).to_pylist():
        amounts_by_type[row["kind"]].append(row["amount"])
    estimates = collect_rows(purchases.approx_amount_quantiles(spark, data_dir))
    assert {row["transaction_type"]: row["amount_count"] for row in estimates} == {
        transaction_type: len(values)
        for transaction_type, values in amounts_by_type.items()
    }
    for row in estimates:
        values = amounts_by_type[row["transaction_type"]]
        for column, quantile in purchases.QUANTILES.items():
            assert row[column] in values
            assert (
                sum(value < row[column] for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= row[column] for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_all_heavy_hitters_are_reported(spark, medium_dir):
    sql = "SELECT customer_id, count(*) AS n FROM raw_logs WHERE customer_id IS NOT NULL GROUP BY ALL"
    counts = {
        row["customer_id"]: row["n"] for row in run_sql(sql, medium_dir).to_pylist()
    }
    total = sum(counts.values())
    reported = {
        row.customer_id: row
        for row in monitors.approx_heavy_customers(spark, medium_dir).collect()
    }
    assert {
        customer_id
        for customer_id, row_count in counts.items()
        if row_count >= 0.005 * total
    } <= set(reported)
    for customer_id, row in reported.items():
        assert counts[customer_id] >= 0.004 * total
        assert abs(row.estimated_rows - counts[customer_id]) <= 0.001 * total
        assert row.total_rows == total
