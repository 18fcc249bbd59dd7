"""Drill-down analyses of the indicators by entity, function, period and peer group."""
