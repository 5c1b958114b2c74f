"""Small synthetic edge cases for the jobs' business rules, with expected results computed by hand instead of SQL."""

from collections import Counter
from datetime import date, timedelta

from tests.comparison import collect_rows
from tests.samples import message, utc
from tillhouse.plans import audits, corrections, errors, message_quality, publishing
from tillhouse.streaming import customers, monitors, purchases

MONDAY = date(2024, 1, 1)


def at(time: str):
    return utc(f"{MONDAY} {time}")


def row(time: str, customer: int | None = 1, **fields) -> dict:
    return {
        "customer_id": customer,
        "event_time": at(time),
        "landed_at": at(time),
        **fields,
    }


def assert_rows(df, *expected):
    assert Counter(tuple(record.values()) for record in collect_rows(df)) == Counter(
        expected
    )


def test_gap_of_exactly_thirty_minutes_continues_session(spark, dataset):
    data_dir = dataset(
        raw_transactions=[row("10:00", transaction_id=1, amount=5.0)] * 2,
        raw_logs=[row("10:30", log_id=1), row("10:45", customer=None, log_id=2)],
        raw_posts=[row("11:00:00.000001")],
    )
    assert_rows(
        customers.stream_customer_sessions(spark, data_dir),
        (1, at("10:00"), at("10:30"), 10.0, 2, 1, 0),
        (1, at("11:00:00.000001"), at("11:00:00.000001"), None, 0, 0, 0),
    )


def test_log_matches_transactions_up_to_ten_minutes_earlier(spark, dataset):
    times = ["10:04:59.999999", "10:05", "10:15", "10:15:00.000001"]
    txns = [row(time, transaction_id=txn_id) for txn_id, time in enumerate(times)] + [
        row("10:10", customer=2)
    ] * 2
    assert_rows(
        purchases.stream_unlogged_transactions(
            spark, dataset(raw_transactions=txns, raw_logs=[row("10:15")])
        ),
        (1, 0, None, at(times[0])),
        (1, 3, None, at(times[3])),
        *[(2, None, None, at("10:10"))] * 2,
    )


def test_unusual_amount_must_exceed_three_times_mean_of_at_least_five_purchases(
    spark, dataset
):
    history = [row("10:00", 1, amount=10.0)] * 5 + [
        row("10:00", 2, amount=amount) for amount in (10, 10, 10, 10, 0)
    ]
    events = [(1, 30), (1, 30.5), (2, 99), (3, 99), (1, 0), (None, 99)]
    messages = [
        message(n, {"customerID": customer, "amount": amount})
        for n, (customer, amount) in enumerate(events)
    ]
    assert_rows(
        customers.stream_unusual_amounts(
            spark, dataset(raw_transactions=history, bus_messages=messages)
        ),
        (0, 1, 30.0, 5, 10.0, False),
        (1, 1, 30.5, 5, 10.0, True),
        (2, 2, 99.0, 4, 10.0, False),
        (3, 3, 99.0, 0, None, False),
    )


def test_alerts_require_min_error_count_and_rate_and_merge_into_incidents(
    spark, dataset
):
    def make_logs(time, n_errors, n_lines):
        return [row(time, log_status=" error ")] * n_errors + [
            row(time, 2, log_status="INFO")
        ] * (n_lines - n_errors)

    logs = (
        make_logs("10:00", 3, 12)
        + make_logs("10:30", 3, 3)
        + make_logs("11:00", 3, 13)
        + make_logs("11:30", 2, 2)
    )
    txns = [
        row("10:29", amount=8),
        row("10:29", amount=-3),
        row("10:29", 2, amount=9),
        row("11:00", amount=7),
    ]
    data_dir = dataset(raw_logs=logs, raw_transactions=txns)
    assert_rows(
        monitors.stream_error_rate_alerts(spark, data_dir),
        (at("10:00"), 12, 3, 0, 0.25, 1, True),
        (at("10:30"), 3, 3, 0, 1.0, 1, True),
        (at("11:00"), 13, 3, 0, 3 / 13, 1, False),
        (at("11:30"), 2, 2, 0, 1.0, 1, False),
    )
    assert_rows(
        errors.error_incidents(spark, data_dir),
        (at("10:00"), at("11:00"), 1.0, 6, 1, 1, 8.0),
    )


def test_merge_audit_distinguishes_duplicates_from_conflicts_and_new_from_existing_keys(
    spark, dataset
):
    batches = {
        "10:00": [(1, 7), (1, 7), (2, 8), (3, 8), (4, None), (5, None)],
        "11:00": [(6, 8), (7, 9)],
    }
    updates = [
        row(time, change_id=n, transaction_id=key)
        for time, changes in batches.items()
        for n, key in changes
    ]
    data_dir = dataset(
        raw_transactions=[row("09:00", transaction_id=7), row("09:00")],
        transaction_updates=updates,
    )
    assert_rows(
        corrections.merge_batch_audit(spark, data_dir),
        (at("10:00"), 6, 5, 2, 1, 1, 1),
        (at("11:00"), 2, 2, 0, 1, 1, 0),
    )


def test_event_time_correction_restates_old_and_new_windows(spark, dataset):
    txns = [row("10:29", transaction_id=1, amount=5)] * 2 + [
        row("10:00", amount=1),
        row("12:00", transaction_id=3),
    ]
    updates = [
        row("10:30", change_id=2, transaction_id=1, amount=7.0),
        row("15:00", change_id=1, transaction_id=1, amount=6.0),
        *[row("10:59", change_id=3, amount=0.5)] * 2,
    ]
    assert_rows(
        corrections.silver_restate_after_updates(
            spark, dataset(raw_transactions=txns, transaction_updates=updates)
        ),
        (1, at("10:00"), 11.0, 1.0, 2, 0),
        (1, at("10:30"), None, 14.5, 0, 2),
    )


def test_only_identical_rows_with_an_id_are_redeliveries(spark, dataset):
    def make_txn(txn_id, amount):
        return row(
            "10:00", transaction_id=txn_id, amount=amount, last_transaction_date=MONDAY
        )

    rows = [
        make_txn(1, 5.0),
        make_txn(1, 5.0) | {"landed_at": at("12:00")},
        make_txn(1, 6.0),
        *[make_txn(None, 2.0)] * 2,
    ]
    assert_rows(
        audits.redelivered_revenue(spark, dataset(raw_transactions=rows)),
        (MONDAY, 5, 1, 20.0, 5.0),
    )


def test_lag_percentiles_use_nearest_rank(spark, dataset):
    lags = [-1, 0, *range(1000, 1018), 10**15]
    sent_times = [
        (at("10:59:59") - timedelta(microseconds=lag)).isoformat() for lag in lags
    ]
    messages = [
        message(n, {"timestamp": time}, f"{MONDAY} 10:59:59")
        for n, time in enumerate([*sent_times, "never"])
    ]
    messages.append(message(99, None, f"{MONDAY} 11:00"))
    assert_rows(
        message_quality.bus_delivery_lag(spark, dataset(bus_messages=messages)),
        (0, at("10:00"), 22, 21, 1, -1, 1008, 1017, 10**15),
        (0, at("11:00"), 1, 0, 0, None, None, None, None),
    )


def test_log_patterns_ignore_ids_and_stack_traces(spark, dataset):
    texts = {
        "10:00": "txn=12 failed\nat line 7",
        "11:00": "txn=3 failed",
        "12:00": "\ntrace",
        "13:00": None,
    }
    logs = [
        row(time, log_status=" Error", log_message=text) for time, text in texts.items()
    ]
    assert_rows(
        errors.log_message_patterns(
            spark, dataset(raw_logs=[*logs, row("09:00", None, log_message="1.5 ٣")])
        ),
        ("ERROR", "txn=# failed", 2, 1, at("10:00"), at("11:00")),
        ("ERROR", "", 1, 1, at("12:00"), at("12:00")),
        (None, "#.# ٣", 1, 0, at("09:00"), at("09:00")),
    )


def test_pseudonym_adds_prefix_and_suffix_to_full_name(spark, dataset):
    names = [
        {"customer_first_name": "Zoë", "customer_last_name": last}
        for last in ("Ark", "", None)
    ]
    data_dir = dataset(
        outbox_records=[
            {"record_id": n, "purchase": purchase} for n, purchase in enumerate(names)
        ]
    )
    pseudonyms_df = publishing.derive_event_fields(spark, data_dir).select("pseudonym")
    assert_rows(pseudonyms_df, ("LoloZoë_ArkUmami85",), ("LoloZoë_Umami85",), (None,))
