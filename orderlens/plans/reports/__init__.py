"""Business metrics for dashboards and reporting tools."""
