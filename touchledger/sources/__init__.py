"""Readers for landed feeds, and storage for output and intermediate tables."""
