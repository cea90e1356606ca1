"""Batch jobs. Each reads the tables of upstream jobs and overwrites its own output, so it can be rerun on its own."""

FACT_TABLE = "fact_orders"
ANOMALY_TABLE = "anomalies"
FORECAST_TABLE = "forecast"
METRICS_TABLE = "model_metrics"
READINESS_TABLE = "series_readiness"
