"""Running session and visitor counts over landed session exports.

Each batch appends the few columns that count to a change log. After a run the counts are made anew from the
newest version of every session, so a newer export takes its session out of the old group and late rows count
like any other. All of it is Spark's own grouping, and no state grows in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kursmart.operators.sessions import map_medium
from kursmart.plans import publish
from kursmart.streaming.upserts import append_batch, daily_session_counts, landed_stream, latest_rows, read_batches, run_available, stored_batches


def counted_columns(sessions: DataFrame, traffic_mediums: DataFrame) -> DataFrame:
    """What decides where a session version counts, and which version is the newest."""
    return map_medium(sessions, traffic_mediums).select(
        "session_id", "loaded_at", "session_date", F.col("medium_clean").alias("medium"), "client_id"
    )


def sessions_stream_daily_counts(
    spark: SparkSession, landing: str, schema: T.StructType, traffic_mediums: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keeps exact sessions and visitors per session date and medium, one published version per run with new rows.

    A batch replayed after a failure finds itself committed and changes nothing; a run stopped before it
    published its counts leaves that to the next one.
    """
    root, versions = f"{out}/counts", f"{out}/versions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(counted_columns(batch, traffic_mediums), versions, batch_id)

    query = run_available(landed_stream(spark, landing, schema, files_per_batch), apply, checkpoint, "sessions_stream_daily_counts")
    stored = stored_batches(spark, versions)
    if stored and stored[-1] + 1 not in publish.published_versions(spark, root):
        latest = latest_rows(read_batches(spark, versions), "session_id", ["loaded_at"])
        publish.publish(daily_session_counts(latest), root, version=stored[-1] + 1)
    return query
