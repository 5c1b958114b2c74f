"""Registry of jobs that can be run by name: bronze reports, auxiliary streams and dataset jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse import models, plans, streaming
from tillhouse.events import LOGS, POSTS, TRANSACTIONS, Feed
from tillhouse.models import anomalies, segments
from tillhouse.plans import activity, audits, customers, errors, purchases
from tillhouse.streaming import customers as customer_streams
from tillhouse.streaming import final_windows, gold, ingest, monitors
from tillhouse.streaming import purchases as purchase_streams


class SideStream(NamedTuple):
    """An auxiliary streaming query that runs alongside the main pipeline.

    ``start`` takes a lakehouse, the input and a ``schedule``. ``view`` transforms the output ``table`` into the result.
    """

    start: Callable[..., StreamingQuery]
    table: tuple[str, str]
    view: Callable[[DataFrame], DataFrame] = lambda df: df


def _bind_feeds(
    start: Callable[..., StreamingQuery], *feeds: Feed
) -> Callable[..., StreamingQuery]:
    return lambda lake, bronze, schedule: start(
        lake, *(bronze[feed] for feed in feeds), schedule=schedule
    )


REPORTS: dict[str, Callable[[Mapping[Feed, DataFrame]], DataFrame]] = {
    "reconciliation": audits.reconciliation,
    "fanout": audits.fanout,
    "lateness": audits.lateness,
    "redeliveries": lambda bronze: audits.redeliveries(bronze[TRANSACTIONS]),
    "revenue": lambda bronze: purchases.revenue(bronze[TRANSACTIONS]),
    "outcomes": lambda bronze: purchases.compute_log_outcomes(
        bronze[TRANSACTIONS], bronze[LOGS]
    ),
    "attribution": lambda bronze: purchases.attribute_posts_to_purchases(
        bronze[TRANSACTIONS], bronze[POSTS]
    ),
    "incidents": lambda bronze: errors.incidents(bronze[LOGS], bronze[TRANSACTIONS]),
    "log-patterns": lambda bronze: errors.summarize_message_patterns(bronze[LOGS]),
    "activity": activity.all_activity,
    "profiles": customers.profiles,
    "identities": customers.identity_clusters,
    "retention": customers.cohort_retention,
    "active-customers": customers.active_customers,
    "segments": segments.segment,
    "anomalies": anomalies.ranked_windows,
}
BRONZE_STREAMS = {
    "conformed": SideStream(gold.start_conformed, gold.CONFORMED),
    "final-windows": SideStream(final_windows.start, final_windows.FINAL_WINDOWS),
    "left-out": SideStream(
        final_windows.start_verdict_counts,
        final_windows.STATUS_COUNTS,
        final_windows.left_out,
    ),
    "sessions": SideStream(
        customer_streams.start_sessions,
        customer_streams.SESSION_PARTS,
        customer_streams.sessions,
    ),
    "sliding-revenue": SideStream(
        _bind_feeds(purchase_streams.start_sliding_revenue, TRANSACTIONS),
        purchase_streams.SLIDING_REVENUE,
    ),
    "unlogged": SideStream(
        _bind_feeds(purchase_streams.start_unlogged, TRANSACTIONS, LOGS),
        purchase_streams.UNLOGGED_TRANSACTIONS,
    ),
    "error-rates": SideStream(
        _bind_feeds(monitors.start_error_rates, LOGS), monitors.ERROR_RATES
    ),
    "heavy-customers": SideStream(
        _bind_feeds(monitors.start_frequent_customers, LOGS),
        monitors.FREQUENT_CUSTOMERS,
        monitors.heavy_customers,
    ),
}
BUS_STREAMS = {
    "quarantine": SideStream(ingest.start_quarantine, ingest.QUARANTINE),
    "unique-messages": SideStream(ingest.start_deduplication, ingest.UNIQUE_MESSAGES),
    "preview": SideStream(ingest.start_preview, ingest.LIVE_PREVIEW, ingest.preview),
    "progress": SideStream(
        monitors.start_bus_sequences,
        monitors.BUS_SEQUENCES,
        monitors.partition_progress,
    ),
}


def discover_dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the library's dataset jobs (public functions taking a session and a ``data_dir``), keyed by name."""
    jobs = {}
    for package in (streaming, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and "data_dir" in inspect.signature(function).parameters
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
