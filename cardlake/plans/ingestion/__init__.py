"""Ingestion plans: request planning, fetch failure tracking and landing of responses."""
