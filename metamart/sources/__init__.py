"""Readers that load and parse documents from upload tables and storage folders."""
