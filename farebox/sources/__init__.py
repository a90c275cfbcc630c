"""Readers: raw trip tables, monthly files, CSV, lookups, message logs, paged JSON."""
