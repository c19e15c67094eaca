"""DataFrame → DataFrame operators: cleaning, deduplication, joins, ranking and checks."""
