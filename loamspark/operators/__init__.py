"""Reusable DataFrame operators: aggregates, joins, windows, reshaping,
recursive filters, grid neighbourhoods, drainage graphs and geometry."""
