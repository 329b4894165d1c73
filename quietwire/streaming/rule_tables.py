"""Live rule tables kept up to date from the rule changelogs read as streams.

Every micro-batch reduces its own updates to the latest per key and merges
them into a stored table with "highest seq wins", keeping deletes as
tombstones.  Updates may arrive in any order and a retried batch merges to
the same version, so the stored table never goes backwards and never
applies an update twice.  The term job also publishes the active term list
(masking order and mask lengths) after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quietwire.operators.changelog import latest_by_key
from quietwire.operators.masking import ranked_terms
from quietwire.plans.moderation import BLOCK_SNAPSHOT_SQL, TERM_SNAPSHOT_SQL
from quietwire.session import new_work_dir
from quietwire.sources import stream_changelog, table_path
from quietwire.sources.logs import BLOCK_LOG, TERM_LOG
from quietwire.sources.versioned import BatchVersionedTable

RULE_SCHEMA = "key STRING, value STRING, seq BIGINT"
ACTIVE_SCHEMA = "term STRING, position INT, mask_length INT"


def run_rule_table_stream(spark: SparkSession, changelog: str, table: str, checkpoint: str,
                          active_list: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that maintains the rule table at ``table``.

    With ``active_list`` the active terms are published there after each batch.
    """
    store = BatchVersionedTable(spark, table, RULE_SCHEMA)
    published = BatchVersionedTable(spark, active_list, ACTIVE_SCHEMA) if active_list else None

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changes = latest_by_key(batch, keep_deletes=True)
        store.merge_latest(changes, ["key"], batch_id)
        if published is not None:
            live = store.read().where(F.col("value").isNotNull())
            published.commit(ranked_terms(live), batch_id)

    stream = stream_changelog(spark, changelog, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_rows(spark: SparkSession, table: str) -> DataFrame:
    return BatchVersionedTable(spark, table, RULE_SCHEMA).read().where(F.col("value").isNotNull())


def block_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the block list from the block changelog as a stream; return it when drained."""
    work = new_work_dir(spark, "block-table")
    run_rule_table_stream(spark, table_path(data_dir, BLOCK_LOG), f"{work}/table",
                          f"{work}/checkpoint").awaitTermination()
    return live_rows(spark, f"{work}/table")


def term_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain term flags (and the active list) from the term changelog as a stream."""
    work = new_work_dir(spark, "term-table")
    run_rule_table_stream(spark, table_path(data_dir, TERM_LOG), f"{work}/table", f"{work}/checkpoint",
                          active_list=f"{work}/active").awaitTermination()
    return live_rows(spark, f"{work}/table")


# Once the changelog is drained, the live tables equal the batch snapshots.
BLOCK_SNAPSHOT_STREAM_SQL = BLOCK_SNAPSHOT_SQL
TERM_SNAPSHOT_STREAM_SQL = TERM_SNAPSHOT_SQL
