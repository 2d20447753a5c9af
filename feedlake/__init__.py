"""feedlake: Spark jobs that turn solar-site readings and weather forecasts into analysis tables.

The library polls-to-tables flow is: landed HTTP responses (reading CSV rows and raw
forecast JSON bodies) are validated, flattened and typed, then merged into
current-state tables (keyed upserts), revision logs (lookback appends) and
snapshot histories, from which the combined weather table and the reports are
derived. Every step is a DataFrame transformation planned by Catalyst; only
sources, sinks and streams touch storage.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
