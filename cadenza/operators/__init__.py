"""Reusable DataFrame steps: row filters, duplicates, aggregates, joins, quantiles, profiles."""
