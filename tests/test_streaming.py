"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from orderlens import cli
from orderlens.operators.facts import build_sold_items
from orderlens.plans.anomalies.queries import isolation_scores
from orderlens.sources.store import BATCH_ID, Store
from orderlens.sources.tables import read_tables
from orderlens.streaming import alerts, ingest, lookups, orders, sales, watch
from tests.brute_force import expected_ingest_counts
from tests.odd_shop import EDGE_CASE_TABLES, item, order, update
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_executed_plan,
    append_parquet_file,
    write_tables,
)


@pytest.fixture
def run_and_stop(store, monkeypatch):
    """Return a function that runs one micro-batch and fails it before the commit, so Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, write_then_fail)

    def run_failing_batch(start_stream, folder):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the commit"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_stream(store, folder).awaitTermination()

    return run_failing_batch


@pytest.fixture
def arrive(store, tmp_path, run_and_stop):
    """Return a function that streams the edge-case tables in three batches.

    Each table's rows arrive in a different order. The second batch fails before its commit and is replayed.
    """

    def feed_batches(start_stream, *streamed_tables):
        folder = write_tables(
            tmp_path / "landing", EDGE_CASE_TABLES | dict.fromkeys(streamed_tables, ())
        )
        for batch_index in range(3):
            for offset, table in enumerate(streamed_tables):
                append_parquet_file(
                    folder,
                    table,
                    EDGE_CASE_TABLES[table][(batch_index + offset) % 3 :: 3],
                )
            if batch_index == 1:
                run_and_stop(start_stream, folder)
            else:
                start_stream(store, folder).awaitTermination()

    return feed_batches


def test_ingest_report_matches_expected_counts(store, odd_shop, arrive):
    arrive(watch.records, "csv_records")
    assert_same_rows(
        ingest.build_ingest_report(store), expected_ingest_counts(odd_shop)
    )


def test_facts_handle_items_arriving_before_or_after_orders(store, odd_shop, arrive):
    arrive(watch.facts, "shop_orders", "order_items")
    assert_same_rows(
        store.read(sales.LIVE_FACT_TABLE).drop(BATCH_ID),
        run_sql_definition(odd_shop, "live_facts"),
    )


def test_order_split_across_batches_is_counted_once(store, odd_shop, arrive):
    arrive(watch.revenue, "order_items")
    expected = run_sql_definition(odd_shop, "revenue_by_month_and_state")
    assert_same_rows(store.read(sales.LIVE_REVENUE_TABLE).drop(BATCH_ID), expected)


def test_price_alerts_are_deduplicated_across_batches(spark, store, odd_shop, arrive):
    tables = read_tables(spark, odd_shop)
    alerts.save_fences(store, build_sold_items(tables), tables["shop_orders"])
    arrive(watch.price_alerts, "order_items")
    assert_same_rows(
        store.read(alerts.ALERT_TABLE).drop(BATCH_ID),
        run_sql_definition(odd_shop, "price_alerts"),
    )
    assert store.read(alerts.ALERT_TABLE).filter("price = 9000").count() == 1


def test_every_batch_is_scored_with_saved_isolation_forest(
    spark, store, odd_shop, arrive
):
    alerts.save_forest(store, build_sold_items(read_tables(spark, odd_shop)))
    arrive(watch.scores, "order_items")
    expected = isolation_scores(spark, odd_shop).drop("iso_score").collect()
    assert_same_rows(
        store.read(alerts.SCORE_TABLE).drop("score_cut", BATCH_ID),
        expected,
        tolerance=0,
    )


def test_late_update_is_counted_but_does_not_overwrite_newer_update(
    store, odd_shop, arrive
):
    arrive(watch.statuses, "order_updates")
    expected = run_sql_definition(odd_shop, "order_statuses")
    assert_same_rows(orders.get_status_log(store).read(), expected)


def test_balances_handle_payments_arriving_before_or_after_items(
    store, odd_shop, arrive
):
    arrive(watch.balances, "order_items", "order_payments")
    assert_same_rows(
        orders.get_balance_log(store).read(),
        run_sql_definition(odd_shop, "open_balances"),
    )


def test_settled_order_is_removed_from_open_balances_and_can_reopen(store, tmp_path):
    folder = write_tables(
        tmp_path / "landing", {"order_items": [item("a", 1, "p", "s", 0.1, 0.2)]}
    )
    query = watch.balances(store, folder, every="0 seconds")
    try:
        query.processAllAvailable()
        assert_same_rows(orders.get_balance_log(store).read(), [("a", 30, 0, -30)])
        append_parquet_file(folder, "order_payments", [("a", 1, "card", 1, 0.3)])
        query.processAllAvailable()
        assert_same_rows(orders.get_balance_log(store).read(), [])
    finally:
        query.stop()
    append_parquet_file(folder, "order_payments", [("a", 1, "card", 1, 0.3)])
    cli.main(["stream", "balances", "--data", folder, "--output", store.root])
    assert_same_rows(orders.get_balance_log(store).read(), [("a", 30, 60, 30)])


def test_running_stream_picks_up_orders_written_after_startup(store, tmp_path):
    folder = write_tables(tmp_path / "landing", {})
    query = watch.revenue(store, folder, every="0 seconds")
    try:
        query.processAllAvailable()
        append_parquet_file(
            folder, "shop_orders", [order("a", None, "shipped", "2024-01-01 00:00:00")]
        )
        append_parquet_file(folder, "order_items", [item("a", 1, "p", "s", 10.0, 2.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.read(sales.LIVE_REVENUE_TABLE).drop(BATCH_ID),
        [("2024-01", None, 12.0, 1, 1)],
    )


def two_month_shop(tmp_path):
    """Write a dataset with outlier-free sales for January and February and return its path."""
    order_rows = [
        order(f"m{month}", "c1", "shipped", f"2024-0{month}-01 00:00:00")
        for month in (1, 2)
    ]
    items = [
        item(f"m{month}", line, "p", "s", 10.0 + line, 0.0)
        for month in (1, 2)
        for line in range(5)
    ]
    customers = [
        (customer_id, customer_id, "01000", "lima", "KV")
        for customer_id in ("c1", "c2")
    ]
    return write_tables(
        tmp_path / "landing",
        {"shop_orders": order_rows, "order_items": items, "customers": customers},
    )


def test_outlier_in_month_unseen_at_first_start_alerts_exactly_once(
    store, tmp_path, run_and_stop
):
    folder = two_month_shop(tmp_path)
    watch.price_alerts(store, folder).awaitTermination()
    append_parquet_file(
        folder, "shop_orders", [order("m3", None, "shipped", "2024-03-01 00:00:00")]
    )
    append_parquet_file(folder, "order_items", [item("m3", 1, "p", "s", 99_999.0, 0.0)])
    run_and_stop(watch.price_alerts, folder)
    append_parquet_file(folder, "order_items", [item("m3", 1, "p", "s", 99_999.0, 0.0)])
    watch.price_alerts(store, folder).awaitTermination()
    assert_same_rows(
        store.read(alerts.ALERT_TABLE).drop(BATCH_ID),
        [("m3", 1, "2024-03", 99_999.0, 2.0, 22.0)],
    )


@pytest.mark.parametrize(
    ("start", "table", "measure", "expected"),
    [
        (
            watch.revenue,
            sales.LIVE_REVENUE_TABLE,
            "array(sum(revenue), sum(order_count))",
            [1220, 3],
        ),
        (
            watch.price_alerts,
            alerts.ALERT_TABLE,
            "sort_array(collect_list(price))",
            [500, 600],
        ),
        (
            watch.scores,
            alerts.SCORE_TABLE,
            "array(count(*), count_if(order_id = 'late'))",
            [12, 2],
        ),
    ],
    ids=["revenue", "alerts", "scores"],
)
def test_item_is_buffered_until_its_order_arrives(
    store, tmp_path, run_and_stop, start, table, measure, expected
):
    folder = two_month_shop(tmp_path)
    append_parquet_file(folder, "order_items", [item("late", 1, "p", "s", 500.0, 0.0)])
    start(store, folder).awaitTermination()
    append_parquet_file(
        folder, "shop_orders", [order("late", None, "shipped", "2024-02-02 00:00:00")]
    )
    run_and_stop(start, folder)
    append_parquet_file(folder, "order_items", [item("late", 2, "p", "s", 600.0, 0.0)])
    start(store, folder).awaitTermination()
    assert store.read(table).selectExpr(measure).first()[0] == expected


@pytest.mark.parametrize(
    ("stream", "table", "measure", "expected"),
    [
        (
            "facts",
            sales.LIVE_FACT_TABLE,
            "struct(count(*), max(year_month))",
            (6, "2024-02"),
        ),
        (
            "revenue",
            sales.LIVE_REVENUE_TABLE,
            "struct(sum(revenue), max(year_month))",
            (77.0, "2024-02"),
        ),
        (
            "price_alerts",
            alerts.ALERT_TABLE,
            "struct(count(*), max(price), max(upper_fence))",
            (1, 17.0, 16.0),
        ),
        (
            "scores",
            alerts.SCORE_TABLE,
            "struct(count(isolation_score), count_if(iso_anomaly) > 1)",
            (6, True),
        ),
        (
            "statuses",
            "order_statuses_changes",
            "struct(count(*), every(status_kept))",
            (1, True),
        ),
    ],
    ids=["facts", "revenue", "alerts", "scores", "statuses"],
)
def test_stream_applies_batch_stage_settings(
    store, tmp_path, stream, table, measure, expected
):
    order_rows = [
        order(f"m{month}", None, "paid", f"13/0{month}/2024 10:00") for month in (1, 2)
    ]
    items = [item("m1", line, "p", "s", 10.0 + line, 0.0) for line in range(5)]
    tables = {
        "shop_orders": [
            *order_rows,
            order("unsold", None, "shipped", "14/02/2024 10:00"),
        ],
        "order_items": [
            *items,
            item("m2", 1, "p", "s", 17.0, 0.0),
            item("unsold", 1, "p", "s", 900.0, 0.0),
        ],
        "order_updates": [update(1, 9, "m1", "c1", "paid", "13/01/2024 10:00")],
    }
    clean = {"statuses": ["paid"], "time_format": "dd/MM/yyyy HH:mm"}
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"clean": clean, "anomaly": {"fence_multiplier": 1.5, "contamination": 0.5}}
        )
    )
    folder = write_tables(tmp_path / "landing", tables)
    cli.main(
        [
            "stream",
            stream,
            "--data",
            folder,
            "--output",
            store.root,
            "--settings",
            str(settings_path),
        ]
    )
    assert tuple(store.read(table).selectExpr(measure).first()[0]) == expected


@pytest.mark.parametrize(
    ("start", "table", "row"),
    [
        (watch.balances, "order_payments", ("o1", 9, "card", 1, 0.3)),
        (
            watch.statuses,
            "order_updates",
            update(99, 9, "o1", "c1", "canceled", "2024-01-01 00:00:00"),
        ),
    ],
    ids=["balances", "statuses"],
)
def test_single_order_change_appends_one_row_without_rewriting_files(
    store, tmp_path, start, table, row
):
    folder = write_tables(tmp_path / "landing", EDGE_CASE_TABLES)
    start(store, folder).awaitTermination()
    files_before = set(Path(store.root).rglob("part-*.parquet"))
    append_parquet_file(folder, table, [row])
    start(store, folder).awaitTermination()
    files_after = set(Path(store.root).rglob("part-*.parquet"))
    assert (
        files_before < files_after
        and store.spark.read.parquet(*map(str, files_after - files_before)).count() == 1
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(100, True), (10, True), (2, False)])
def test_keys_are_broadcast_only_within_key_count_limit(
    spark, configure, monkeypatch, limit, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", limit)
    matched_df = lookups.filter_by_keys(
        spark.range(1000), spark.range(50).selectExpr("id % 5 AS id"), "id"
    )
    assert ("Broadcast" in get_executed_plan(matched_df)) == broadcasts
    assert_same_rows(matched_df, zip(range(5)))


def test_micro_batch_filters_stored_tables_before_shuffle(
    store, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    folder = two_month_shop(tmp_path)
    plans = []
    original_append_batch = Store.append_batch
    watch.revenue(store, folder).awaitTermination()

    def capture_plan(self, name, rows, batch_id):
        plans.append(get_executed_plan(rows))
        original_append_batch(self, name, rows, batch_id)

    monkeypatch.setattr(Store, "append_batch", capture_plan)
    append_parquet_file(folder, "order_items", [item("m1", 9, "p", "s", 1.0, 0.0)])
    watch.revenue(store, folder).awaitTermination()
    for table in ("customers.parquet", "counted_sales"):
        nodes_above_scan = re.findall(
            r"Exchange|BroadcastHashJoin.*LeftSemi", plans[0][: plans[0].index(table)]
        )
        assert nodes_above_scan[-1] != "Exchange"
