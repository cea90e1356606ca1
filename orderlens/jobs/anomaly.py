"""Anomaly stage: detect anomalous order items, then write and export them for review."""

import logging

from pyspark.sql import Row

from orderlens.jobs import ANOMALY_TABLE, FACT_TABLE
from orderlens.operators.anomalies import detect_anomalies
from orderlens.settings import AnomalySettings
from orderlens.sources.scratch import scratch_scope
from orderlens.sources.store import Store

log = logging.getLogger(__name__)


@scratch_scope()
def run(store: Store, settings: AnomalySettings = AnomalySettings()) -> Row:
    """Score the stored fact table, write and export its anomalies, and return their count and percentage."""
    fact_df = store.read(FACT_TABLE)
    store.write(ANOMALY_TABLE, detect_anomalies(fact_df, settings).hint("rebalance"))
    store.export(ANOMALY_TABLE)
    anomaly_count = store.row_count(ANOMALY_TABLE)
    item_count = store.row_count(FACT_TABLE)
    anomaly_pct = 100 * anomaly_count / item_count if item_count else None
    log.info(
        "Flagged %d of %d items (%.1f%%)", anomaly_count, item_count, anomaly_pct or 0
    )
    return Row(
        anomaly_count=anomaly_count, item_count=item_count, anomaly_pct=anomaly_pct
    )
