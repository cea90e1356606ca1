"""The fact table and data quality audits of its inputs."""
