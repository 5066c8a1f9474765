"""Tests for the touchledger library."""
