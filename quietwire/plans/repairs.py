"""Jobs that put things right afterwards: recover rejected messages, undo rule edits.

Each ``name(spark, data_dir)`` function reads the logs in ``data_dir`` and
returns the rows to publish; the functions beside it publish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.operators.changelog import latest_by_key, median_seq
from quietwire.operators.records import distinct_records
from quietwire.operators.wire import OK, UNKNOWN_FIELD, decode_records, reject_records
from quietwire.plans.moderation import _records, _rules, moderate_decoded
from quietwire.plans.reports import top_dropped_senders
from quietwire.plans.rule_tables import _block_log, _term_log
from quietwire.plans.rules import Rules
from quietwire.plans.sql_views import MODERATION_VIEWS, mask_sql, median_seq_sql, snapshot_at_sql
from quietwire.session import materialize
from quietwire.sources.versioned import BatchVersionedTable


def recoverable(rejects: DataFrame) -> DataFrame:
    """The quarantined records that decode once fields besides text and receiver are ignored."""
    extra = rejects.where(F.col("status") == UNKNOWN_FIELD).select("seq", "ts", "key", "value")
    return decode_records(distinct_records(extra), ignore_unknown=True).where(F.col("status") == OK)


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderated messages that were rejected only because of unknown fields in their payload."""
    return moderate_decoded(recoverable(reject_records(_records(spark, data_dir))), _rules(spark, data_dir))


def recover_stored_rejects(quarantine: BatchVersionedTable, delivered: BatchVersionedTable, rules: Rules) -> None:
    """Deliver what can be recovered from a stored quarantine and take it out of there.

    Recovered records that a block drops leave the quarantine as well.  The
    delivered table is committed first, and skips rows it already has: a run that
    stopped in between, or a second run, delivers nothing twice.
    """
    rejects = quarantine.read()
    found = materialize(recoverable(rejects), "recovered")
    version = delivered.latest_version()
    delivered.upsert(moderate_decoded(found, rules), ["seq"], 0 if version is None else version + 1)
    left = rejects.join(found.select("seq"), "seq", "left_anti").select(*rejects.columns)
    quarantine.commit(left, (quarantine.latest_version() or 0) + 1)


def account_records(records: DataFrame, accounts: list[str]) -> DataFrame:
    """``seq`` of every record that one of the accounts sent or was sent, whether or not it can be decoded."""
    named = decode_records(records, rejected_receivers=True)
    return named.where(F.col("sender").isin(accounts) | F.col("receiver").isin(accounts)).select("seq").distinct()


def account_blocks(log: DataFrame, accounts: list[str]) -> DataFrame:
    """The updates of a block log whose key names one of the accounts, whichever of its colons divides it."""
    parts = F.split("key", ":")
    cuts = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
    names = F.concat(F.transform(cuts, lambda i: F.array_join(F.slice(parts, F.lit(1), i), ":")),
                     F.transform(cuts, lambda i: F.array_join(F.slice(parts, i + 1, F.size(parts)), ":")))
    return log.where(F.contains("key", F.lit(":")) & F.arrays_overlap(names, F.array(*map(F.lit, accounts)).cast("array<string>")))


def erase_accounts(spark: SparkSession, data_dir: str, accounts: list[str] | None = None) -> DataFrame:
    """``log, seq`` of everything stored about the accounts (default: the senders most dropped by blocks)."""
    if accounts is None:
        accounts = [r["sender"] for r in top_dropped_senders(spark, data_dir).collect()]
    messages = account_records(_records(spark, data_dir), accounts)
    blocks = account_blocks(_block_log(spark, data_dir), accounts).select("seq").distinct()
    return messages.select(F.lit("message").alias("log"), "seq").unionByName(blocks.select(F.lit("block").alias("log"), "seq"))


def erase_stored_accounts(accounts: list[str], messages: BatchVersionedTable, blocks: BatchVersionedTable,
                          delivered: BatchVersionedTable, quarantine: BatchVersionedTable, block_list: BatchVersionedTable) -> None:
    """Replace every stored table by a version without the accounts.

    The logs come last: a run that stopped in between finds the same records again.
    """
    found = materialize(account_records(messages.read(), accounts), "erased")

    def keep(table: BatchVersionedTable, rows: DataFrame) -> None:
        version = table.latest_version()
        if version is not None:
            table.commit(rows, version + 1)

    def others(table: BatchVersionedTable) -> DataFrame:
        rows = table.read()
        return rows.join(found, "seq", "left_anti").select(*rows.columns)

    def unnamed(table: BatchVersionedTable) -> DataFrame:
        rows = table.read()
        return rows.exceptAll(account_blocks(rows, accounts))

    keep(delivered, others(delivered))
    keep(quarantine, others(quarantine))
    keep(block_list, unnamed(block_list))
    keep(blocks, unnamed(blocks))
    keep(messages, others(messages))


def rollback_updates(log: DataFrame, bound: int | None) -> DataFrame:
    """``key, value`` updates that bring a rule log's table back to its state at ``bound``."""
    then = latest_by_key(log, bound if bound is not None else -(1 << 62)).select("key", F.col("value").alias("then"))
    now = latest_by_key(log).select("key", F.col("value").alias("now"))
    return (then.join(now, "key", "full").where(~F.col("then").eqNullSafe(F.col("now")))
            .select("key", F.col("then").alias("value")))


def rule_rollback(spark: SparkSession, data_dir: str, block_bound: int | None = None,
                  term_bound: int | None = None) -> DataFrame:
    """Updates that bring both rule tables back to an earlier log position (default: the median seq)."""
    parts = []
    for name, log, bound in (("block", _block_log(spark, data_dir), block_bound),
                             ("term", _term_log(spark, data_dir), term_bound)):
        updates = rollback_updates(log, median_seq(log) if bound is None else bound)
        parts.append(updates.select(F.lit(name).alias("log"), "key", "value"))
    return parts[0].unionByName(parts[1])


def publish_rollback(log: DataFrame, bound: int, path: str, after: int, fmt: str = "parquet") -> None:
    """Append the rollback of one rule log to its stored files, as its newest updates.

    ``after`` is the highest position in use on the log clock that all logs share;
    the new updates come above it and above every position of the log itself.  Every
    key is updated once, so their order does not matter.
    """
    updates = materialize(rollback_updates(log, bound), "rollback")
    top = max(after, log.agg(F.max("seq")).first()[0] or 0)
    (updates.select((F.monotonically_increasing_id() + F.lit(top + 1)).alias("seq"), F.current_timestamp().alias("ts"),
                    "key", "value").write.format(fmt).mode("append").save(path))


# ------------------------------------------------ reference SQL (DuckDB)

RECOVER_REJECTS_SQL = MODERATION_VIEWS + f""",
again AS (
  SELECT seq, ts, sender, json_extract_string(j, '$.receiver') AS receiver, json_extract_string(j, '$.text') AS text
  FROM dec_status
  WHERE status = 'unknown_field'
    AND coalesce(json_type(j, '$.text') NOT IN ('OBJECT', 'ARRAY'), true)
    AND coalesce(json_type(j, '$.receiver') NOT IN ('OBJECT', 'ARRAY'), true)
)
SELECT seq, ts, sender, receiver, {mask_sql('text', '(SELECT terms FROM term_list)')} AS text
FROM again
WHERE coalesce(receiver, 'null') || ':' || coalesce(sender, 'null') NOT IN (SELECT key FROM block_snapshot)"""


def _rollback_sql(name: str) -> str:
    table = f"{name}_log"
    return f"""
SELECT '{name}' AS log, key, t.value AS value
FROM ({snapshot_at_sql(table, median_seq_sql(table))}) t
FULL JOIN ({snapshot_at_sql(table, '9223372036854775807')}) n USING (key)
WHERE t.value IS DISTINCT FROM n.value"""


RULE_ROLLBACK_SQL = _rollback_sql("block") + "\nUNION ALL" + _rollback_sql("term")
