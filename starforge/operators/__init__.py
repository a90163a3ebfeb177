"""Generic DataFrame operators: reshaping, joins, quality checks, running
totals, history, graphs, sketches and learned models."""
