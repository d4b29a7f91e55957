"""Reusable table operators: filters, joins, band lookups, aggregates, per-key windows, gates."""
