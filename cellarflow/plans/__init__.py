"""Analytical plans: gold tables and reports built from the silver and source tables."""
