"""Data quality audits for landed files and staging tables."""
