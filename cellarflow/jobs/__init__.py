"""Pipeline stages: bronze landing, silver cleaning and upsert, gold rebuild, and the daily run.

Each stage takes a session, a :class:`~cellarflow.sources.warehouse.Warehouse` and its
inputs as arguments, rejects missing settings before any read, and raises on failure.
"""
