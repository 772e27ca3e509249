"""Reusable DataFrame operators: de-duplication, effective-dated joins, exact
quantiles, profiling tables, ranking, lifecycle accounting and running counts."""
