"""Reusable DataFrame operators: keys, joins, aggregates, ranking and quality checks."""
