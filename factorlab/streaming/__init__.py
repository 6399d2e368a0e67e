"""Streaming ingestion and scoring, and the batch upsert that matches it."""
