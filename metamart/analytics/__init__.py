"""Analytical DataFrame queries over the catalog."""
