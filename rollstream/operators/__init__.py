"""Operators on DataFrames: filters, joins, aggregates, routing, iteration, sketches."""
