"""Shared test data, expected results and comparison helpers."""
