"""Clean stage: build the order-item fact table from six raw tables."""

import logging

from pyspark.sql import DataFrame, Observation, Row

from orderlens.jobs import FACT_TABLE
from orderlens.operators.facts import (
    ItemJoinInputs,
    build_fact_orders,
    has_order_skew,
    build_price_histogram,
)
from orderlens.operators.updates import VERSION_COLUMNS
from orderlens.settings import CleanSettings
from orderlens.sources.scratch import scratch_scope
from orderlens.sources.store import BATCH_ID, Store
from orderlens.sources.tables import Tables

log = logging.getLogger(__name__)

# The stored order table is partitioned by this column once updates are merged into it.
PURCHASE_MONTH = "purchase_month"


def read_raw_tables(store: Store) -> Tables:
    """Return the store's raw tables without the metadata columns used for loading and merging."""
    return Tables(
        lambda name: store.read(name).drop(
            "drop_no", BATCH_ID, PURCHASE_MONTH, *VERSION_COLUMNS
        )
    )


@scratch_scope()
def store_facts(
    store: Store,
    tables: Tables,
    settings: CleanSettings = CleanSettings(),
    census: DataFrame | None = None,
    items: ItemJoinInputs | None = None,
    split_orders: bool = True,
    distinct_prices: int | None = None,
) -> None:
    """Build the fact table and overwrite the stored one."""
    fact_df = build_fact_orders(
        tables, settings, census, items, split_orders, distinct_prices
    )
    store.write(FACT_TABLE, fact_df, "year_month" if settings.by_month else None)


@scratch_scope()
def run(
    store: Store,
    settings: CleanSettings = CleanSettings(),
    tables: Tables | None = None,
    items: ItemJoinInputs | None = None,
) -> Row:
    """Write and export the fact table, and return the counts of rows joined, with a purchase timestamp, and kept.

    ``tables`` defaults to the store's raw tables. Logs a warning if no purchase timestamp matches the
    time format, which nearly always means that the source export uses a different one.
    Runs that differ only in their orders and settings can share ``items``; see ``facts.shared_items``.
    """
    tables = tables or read_raw_tables(store)
    split_orders = (
        items.split_orders if items else has_order_skew(tables["order_items"])
    )
    observation = Observation()
    price_histogram = build_price_histogram(
        tables, settings, items, split_orders, observation
    )
    metrics = observation.get
    counts = Row(
        **{name: metrics[name] for name in ("joined_rows", "dated_rows", "fact_rows")}
    )
    store_facts(
        store,
        tables,
        settings,
        price_histogram,
        items,
        split_orders,
        metrics["distinct_prices"],
    )
    store.export(FACT_TABLE, gzip=settings.gzip_export)
    log.info("Joined %d rows and kept %d", counts["joined_rows"], counts["fact_rows"])
    if counts["joined_rows"] and not counts["dated_rows"]:
        log.warning(
            "No purchase time is written as %s, so there are no facts; set time_format",
            settings.time_format,
        )
    return counts
