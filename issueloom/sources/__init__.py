"""Readers of landed tables and files, and the table sinks (CSV export, quarantine, file tables)."""
