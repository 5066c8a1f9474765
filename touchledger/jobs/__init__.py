"""Idempotent batch jobs that update warehouse tables."""
