"""kursmart: a Spark-native engine for a car dealer's rate feeds, web sessions and sales mart.

Exchange rates arrive as landed XML and JSON feed documents; they are parsed, checked and merged
into a rate table (historical backfill and daily upsert, batch or streaming). Web-analytics sessions
and two sales exports are cleaned, deduplicated and joined with the model catalogue and the day's
rate into a one-row-per-session mart, from which the dashboard tables are aggregated.

Every job is a plain function from DataFrames to DataFrames built from Spark's built-in operators,
so Catalyst prunes columns, pushes filters into the Parquet scans and plans the shuffles.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
