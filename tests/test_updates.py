from collections import Counter

import pytest

from orderlens import cli
from orderlens.jobs import (
    ANOMALY_TABLE,
    FACT_TABLE,
    FORECAST_TABLE,
    METRICS_TABLE,
    clean,
    stages,
    update,
)
from orderlens.operators.updates import get_latest_versions
from orderlens.plans.updates.queries import rerun_after_updates
from orderlens.settings import CleanSettings
from orderlens.sources.schemas import ARCHIVE_SCHEMAS, SCHEMAS
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables
from tests import odd_shop as shop
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    read_raw_rows,
    write_tables,
)


def make_updates_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_updates"])


def assert_table_matches_definition(store, table, folder, definition):
    expected = run_sql_definition(folder, definition)
    assert_same_rows(store.read(table).select(*expected[0].asDict()), expected)


def test_handles_out_of_order_and_duplicate_update_batches(spark, odd_shop, store):
    for table in ARCHIVE_SCHEMAS:
        store.write(table, read_tables(spark, odd_shop)[table])
    clean.run(store)
    for rows in (shop.UPDATES[::3], shop.UPDATES[7:], shop.UPDATES[1:7]):
        update.run(store, make_updates_df(spark, rows))
    assert_table_matches_definition(
        store, update.ORDER_TABLE, odd_shop, "merged_orders"
    )
    assert_table_matches_definition(store, FACT_TABLE, odd_shop, "refreshed_facts")

    cli.main(
        [
            "update",
            "--output",
            store.root,
            "--updates",
            f"{odd_shop}/order_updates.parquet",
        ]
    )
    refreshed_rows = store.read(FACT_TABLE).collect()
    assert_table_matches_definition(store, FACT_TABLE, odd_shop, "refreshed_facts")
    clean.store_facts(store, clean.read_raw_tables(store))
    assert_same_rows(store.read(FACT_TABLE), refreshed_rows)


# Adding four low-priced items lowers the 0.78 quantile from 63 to 48.76, below January's price of 50.
@pytest.mark.parametrize(
    ("quantile", "january_is_rewritten"), [(0.999, False), (0.78, True)]
)
def test_partition_without_updates_is_rewritten_only_if_outlier_flag_changes(
    spark, odd_shop, store, quantile, january_is_rewritten
):
    tables = read_tables(spark, odd_shop)
    settings = CleanSettings(outlier_quantile=quantile, by_month=True)
    clean.store_facts(store, tables, settings)
    january_files, march_files = (
        list_data_files(store, FACT_TABLE, f"year_month=2024-0{month}")
        for month in (1, 3)
    )
    late_updates = [
        shop.update(n, 1, f"o{n}", "c1", "shipped", "2024-07-01 12:00:00")
        for n in (4, 5, 7, 8)
    ]
    update.refresh_facts(
        store,
        tables,
        get_latest_versions(make_updates_df(spark, late_updates)),
        settings,
    )
    assert (
        list_data_files(store, FACT_TABLE, "year_month=2024-01") != january_files
    ) == january_is_rewritten
    assert list_data_files(store, FACT_TABLE, "year_month=2024-03") == march_files
    assert (
        store.read(FACT_TABLE).filter("price = 50").first().price_outlier
        == january_is_rewritten
    )


def test_refresh_matches_full_rebuild_and_reports_anomaly_changes(
    spark, sample_shop, store, tmp_path
):
    def run_and_count_anomalies(output_store, tables):
        for table in ARCHIVE_SCHEMAS:
            output_store.write(table, tables[table])
        stages.run_stages(output_store, start_at="clean")
        flagged = output_store.read(ANOMALY_TABLE).collect()
        return Counter(row.order_id for row in flagged), Counter(
            row.order_id for row in flagged if row.iqr_price_flag
        )

    tables = read_tables(spark, sample_shop)
    fresh_store = Store(spark, str(tmp_path / "fresh"))
    before, iqr_before = run_and_count_anomalies(store, tables)
    changes_df = update.renew(store, tables["order_updates"])
    after, iqr_after = run_and_count_anomalies(
        fresh_store, clean.read_raw_tables(store)
    )
    for table in (FACT_TABLE, ANOMALY_TABLE, FORECAST_TABLE, METRICS_TABLE):
        assert_same_rows(
            store.read_export(table),
            fresh_store.read_export(table).collect(),
            tolerance=0,
        )
    updated_ids = {row.order_id for row in read_raw_rows(sample_shop, "order_updates")}
    expected = []
    for key in before | after:
        change = "new" if not before[key] else "kept" if after[key] else "cleared"
        expected.append(
            (
                key,
                change,
                key in updated_ids,
                before[key],
                after[key],
                iqr_before[key],
                iqr_after[key],
            )
        )
    assert_same_rows(changes_df, expected)


def test_anomalies_are_unchanged_without_updates(spark, tmp_path):
    rows = rerun_after_updates(
        spark, write_tables(tmp_path, shop.EDGE_CASE_TABLES | {"order_updates": []})
    ).collect()
    assert rows and all(
        row[1:4] == ("kept", False, row.anomalies_after) for row in rows
    )
