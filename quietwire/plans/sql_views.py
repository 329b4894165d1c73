"""Reference SQL (DuckDB dialect) shared by the jobs' reference queries.

Each job module keeps, beside its Spark code, a ``<JOB>_SQL`` constant: a
plain SQL statement over the three logs registered as views named
``message_log``, ``block_log`` and ``term_log``.  The statements are written
independently of the Spark plans, row at a time where that is simplest, so
the tests can compare the two.  This module holds the common pieces:
de-duplication by ``seq``, decoding, the rule snapshots and the masking
function M.

DuckDB folds Unicode case under ``(?i)``, so the masking expression spells
each ASCII letter of a term as a two-letter class instead; and DuckDB's JSON
reader accepts a trailing comma, which strict JSON does not, so the decode
view rejects that explicitly.
"""

from __future__ import annotations

# Decoded messages: one row per distinct seq with sender, receiver, text, status.
MESSAGE_VIEWS = r"""
ml AS (
  SELECT seq, any_value(ts) AS ts, any_value(key) AS key, any_value(value) AS value
  FROM message_log GROUP BY seq
),
dec_raw AS (
  SELECT seq, ts, key, value, try(decode(key)) AS sender, try(decode(value)) AS s
  FROM ml
),
dec_json AS (
  SELECT *, regexp_extract(s, '^[ \t\r\n]*(\{.*\})', 1, 's') AS j FROM dec_raw
),
dec_status AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
      WHEN s IS NULL THEN 'malformed'
      WHEN trim(s, ' ' || chr(9) || chr(13) || chr(10)) = 'null' THEN 'empty'
      WHEN j = '' OR NOT coalesce(try(json_valid(j)), false) THEN 'malformed'
      WHEN json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN regexp_matches(j, ',[ \t\r\n]*[}\]]') THEN 'malformed'
      WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('text', 'receiver'))) > 0 THEN 'unknown_field'
      WHEN coalesce(json_type(j, '$.text') IN ('OBJECT', 'ARRAY'), false)
        OR coalesce(json_type(j, '$.receiver') IN ('OBJECT', 'ARRAY'), false) THEN 'bad_type'
      ELSE 'ok'
    END AS status
  FROM dec_json
),
messages AS (
  SELECT seq, ts, key, value, sender, status,
         CASE WHEN status = 'ok' THEN json_extract_string(j, '$.receiver') END AS receiver,
         CASE WHEN status = 'ok' THEN json_extract_string(j, '$.text') END AS text
  FROM dec_status
),
okm AS (
  SELECT seq, ts, sender, receiver, text,
         coalesce(receiver, 'null') || ':' || coalesce(sender, 'null') AS block_key
  FROM messages WHERE status = 'ok'
)"""

# Rule snapshots: latest update per key by seq, deletes removed.
RULE_VIEWS = r"""
block_snapshot AS (
  SELECT key, value, seq FROM (
    SELECT key, value, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM block_log WHERE key IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL
),
term_snapshot AS (
  SELECT key, value, seq FROM (
    SELECT key, value, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM term_log WHERE key IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL
),
active_terms AS (
  SELECT key AS term,
         CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS position,
         CAST(length(regexp_replace(key, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS INTEGER) AS mask_length
  FROM term_snapshot WHERE value = 'yes'
),
term_list AS (
  SELECT coalesce(list(term ORDER BY term), []) AS terms FROM active_terms
)"""


def mask_sql(text: str, terms: str) -> str:
    """DuckDB expression for M(text) with a list of terms already in masking order."""
    return rf"""list_reduce(list_prepend({text}, {terms}), lambda acc, w: regexp_replace(acc,
      array_to_string(list_transform(string_split(w, ''), lambda c:
        CASE WHEN regexp_matches(c, '^[A-Za-z]$') THEN '[' || lower(c) || upper(c) || ']'
             ELSE regexp_escape(c) END), ''),
      repeat('*', length(regexp_replace(w, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))),
      'g'))"""


def stars_sql(expr: str) -> str:
    return f"(length({expr}) - length(replace({expr}, '*', '')))"


def with_views(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ALL_VIEWS = with_views(MESSAGE_VIEWS, RULE_VIEWS)

# Delivered rows of the moderation job, as a reusable view.
DELIVERED_VIEW = rf"""
delivered AS (
  SELECT seq, ts, sender, receiver, {mask_sql('text', '(SELECT terms FROM term_list)')} AS text
  FROM okm WHERE block_key NOT IN (SELECT key FROM block_snapshot)
),
blocked AS (
  SELECT o.seq, o.ts, o.sender, o.receiver, o.block_key, b.value AS block_reason, b.seq AS block_seq
  FROM okm o JOIN block_snapshot b ON b.key = o.block_key
)"""

MODERATION_VIEWS = with_views(MESSAGE_VIEWS, RULE_VIEWS, DELIVERED_VIEW)

# Replay: rules in force at each message's arrival (updates with a smaller seq).
ASOF_VIEW = rf"""
bl AS (SELECT DISTINCT seq, key, value FROM block_log WHERE key IS NOT NULL),
tl AS (SELECT DISTINCT seq, key, value FROM term_log WHERE key IS NOT NULL),
asof_kept AS (
  SELECT o.* FROM okm o ASOF LEFT JOIN bl ON bl.key = o.block_key AND o.seq > bl.seq
  WHERE bl.value IS NULL
),
asof_pairs AS (
  SELECT k.seq, t.key AS term
  FROM asof_kept k CROSS JOIN (SELECT DISTINCT key FROM tl) t
),
asof_flags AS (
  SELECT p.seq, p.term, tl.value
  FROM asof_pairs p ASOF LEFT JOIN tl ON tl.key = p.term AND p.seq > tl.seq
),
asof_terms AS (
  SELECT seq, coalesce(list(term ORDER BY term) FILTER (WHERE value = 'yes'), []) AS terms
  FROM asof_flags GROUP BY seq
),
asof_delivered AS (
  SELECT k.seq, k.ts, k.sender, k.receiver,
         {mask_sql('k.text', 'coalesce(a.terms, [])')} AS text
  FROM asof_kept k LEFT JOIN asof_terms a ON a.seq = k.seq
)"""

REPLAY_VIEWS = with_views(MESSAGE_VIEWS, RULE_VIEWS, DELIVERED_VIEW, ASOF_VIEW)


def median_seq_sql(table: str) -> str:
    """The distinct seq at 0-based position floor(n/2)."""
    return f"""(SELECT seq FROM (
      SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS i FROM (SELECT DISTINCT seq FROM {table}))
      WHERE i = (SELECT count(DISTINCT seq) // 2 FROM {table}))"""


def snapshot_at_sql(table: str, bound: str) -> str:
    return f"""SELECT key, value, seq FROM (
    SELECT key, value, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM {table} WHERE key IS NOT NULL AND seq <= {bound})
  WHERE rn = 1 AND value IS NOT NULL"""


def intervals_sql(table: str, on_expr: str, with_reason: bool) -> str:
    """Intervals of consecutive 'on' updates per key, opened and closed by state changes."""
    reason = ", value AS start_reason" if with_reason else ""
    reason_out = ", start_reason" if with_reason else ""
    return f"""
WITH u AS (SELECT DISTINCT seq, key, value FROM {table} WHERE key IS NOT NULL),
s AS (SELECT seq, key, value, coalesce({on_expr}, false) AS st FROM u),
p AS (SELECT *, coalesce(lag(st) OVER (PARTITION BY key ORDER BY seq), false) AS prev FROM s),
c AS (SELECT * FROM p WHERE st <> prev),
o AS (SELECT key, seq AS start_seq, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS end_seq, st{reason} FROM c)
SELECT key, start_seq, end_seq{reason_out} FROM o WHERE st"""
