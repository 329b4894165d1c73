"""Every job with reference SQL agrees with it, row for row, on the odd tables.

The odd tables carry nulls, repeated rows, repeated keys and every kind of
broken payload, so they exercise the edge cases of each job.
"""

from __future__ import annotations

import pytest
from oracle import compare

from quietwire.plans import graphs, log_checks, moderation, repairs, replay, reports, rule_tables
from quietwire.streaming import moderation as stream_moderation
from quietwire.streaming import rule_tables as stream_rules
from quietwire.streaming import traffic as stream_traffic

PAIRS = [
    (moderation.decode_messages_job, moderation.DECODE_MESSAGES_SQL),
    (moderation.message_rejects, moderation.MESSAGE_REJECTS_SQL),
    (moderation.reject_counts, moderation.REJECT_COUNTS_SQL),
    (moderation.block_snapshot, moderation.BLOCK_SNAPSHOT_SQL),
    (moderation.term_snapshot, moderation.TERM_SNAPSHOT_SQL),
    (moderation.active_terms, moderation.ACTIVE_TERMS_SQL),
    (moderation.mask_messages_job, moderation.MASK_MESSAGES_SQL),
    (moderation.mask_one_term, moderation.MASK_ONE_TERM_SQL),
    (moderation.moderate_batch, moderation.MODERATE_BATCH_SQL),
    (moderation.filtered_export_hourly, moderation.FILTERED_EXPORT_HOURLY_SQL),
    (moderation.block_lookup, moderation.BLOCK_LOOKUP_SQL),
    (moderation.blocked_messages, moderation.BLOCKED_MESSAGES_SQL),
    (moderation.tap_counts, moderation.TAP_COUNTS_SQL),
    (moderation.moderation_audit, moderation.MODERATION_AUDIT_SQL),
    (replay.moderate_asof, replay.MODERATE_ASOF_SQL),
    (replay.rule_drift, replay.RULE_DRIFT_SQL),
    (replay.remask_delivered, replay.REMASK_DELIVERED_SQL),
    (rule_tables.block_snapshot_asof, rule_tables.BLOCK_SNAPSHOT_ASOF_SQL),
    (rule_tables.term_snapshot_asof, rule_tables.TERM_SNAPSHOT_ASOF_SQL),
    (rule_tables.rule_snapshot_merge, rule_tables.RULE_SNAPSHOT_MERGE_SQL),
    (rule_tables.block_history, rule_tables.BLOCK_HISTORY_SQL),
    (rule_tables.term_history, rule_tables.TERM_HISTORY_SQL),
    (rule_tables.block_intervals, rule_tables.BLOCK_INTERVALS_SQL),
    (rule_tables.term_intervals, rule_tables.TERM_INTERVALS_SQL),
    (rule_tables.block_lists_by_receiver, rule_tables.BLOCK_LISTS_BY_RECEIVER_SQL),
    (rule_tables.mutual_blocks, rule_tables.MUTUAL_BLOCKS_SQL),
    (rule_tables.top_blocked_senders, rule_tables.TOP_BLOCKED_SENDERS_SQL),
    (rule_tables.shadowed_terms, rule_tables.SHADOWED_TERMS_SQL),
    (rule_tables.block_key_anomalies, rule_tables.BLOCK_KEY_ANOMALIES_SQL),
    (rule_tables.term_flag_anomalies, rule_tables.TERM_FLAG_ANOMALIES_SQL),
    (reports.sender_stats, reports.SENDER_STATS_SQL),
    (reports.receiver_stats, reports.RECEIVER_STATS_SQL),
    (reports.pair_traffic, reports.PAIR_TRAFFIC_SQL),
    (reports.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    (reports.daily_active_senders, reports.DAILY_ACTIVE_SENDERS_SQL),
    (reports.top_dropped_senders, reports.TOP_DROPPED_SENDERS_SQL),
    (reports.block_effect, reports.BLOCK_EFFECT_SQL),
    (reports.term_hits, reports.TERM_HITS_SQL),
    (reports.pre_block_messages, reports.PRE_BLOCK_MESSAGES_SQL),
    (log_checks.dedup_message_log, log_checks.DEDUP_MESSAGE_LOG_SQL),
    (log_checks.producer_retries, log_checks.PRODUCER_RETRIES_SQL),
    (log_checks.late_records, log_checks.LATE_RECORDS_SQL),
    (log_checks.colliding_block_keys, log_checks.COLLIDING_BLOCK_KEYS_SQL),
    (log_checks.case_variant_blocks, log_checks.CASE_VARIANT_BLOCKS_SQL),
    (graphs.block_graph_components, graphs.BLOCK_GRAPH_COMPONENTS_SQL),
    (log_checks.rejects_by_sender, log_checks.REJECTS_BY_SENDER_SQL),
    (rule_tables.block_churn_daily, rule_tables.BLOCK_CHURN_DAILY_SQL),
    (rule_tables.receiver_block_lists_asof, rule_tables.RECEIVER_BLOCK_LISTS_ASOF_SQL),
    (rule_tables.term_activity_timeline, rule_tables.TERM_ACTIVITY_TIMELINE_SQL),
    (log_checks.delivered_dedup_check, log_checks.DELIVERED_DEDUP_CHECK_SQL),
    (repairs.recover_rejects, repairs.RECOVER_REJECTS_SQL),
    (repairs.rule_rollback, repairs.RULE_ROLLBACK_SQL),
    (stream_moderation.moderate_stream, stream_moderation.MODERATE_STREAM_SQL),
    (stream_rules.block_snapshot_stream, stream_rules.BLOCK_SNAPSHOT_STREAM_SQL),
    (stream_rules.term_snapshot_stream, stream_rules.TERM_SNAPSHOT_STREAM_SQL),
    (stream_traffic.dedup_stream, stream_traffic.DEDUP_STREAM_SQL),
    (stream_traffic.traffic_windows_stream, stream_traffic.TRAFFIC_WINDOWS_STREAM_SQL),
    (stream_traffic.burst_senders_stream, stream_traffic.BURST_SENDERS_STREAM_SQL),
    (stream_traffic.sender_sessions_stream, stream_traffic.SENDER_SESSIONS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, odd_dir, job, sql):
    assert compare(job(spark, odd_dir), sql, odd_dir) == ""
