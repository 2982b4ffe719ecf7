"""Incremental jobs over responses as they land."""
