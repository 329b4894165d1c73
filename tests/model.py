"""A brute-force, pure-Python statement of what the jobs compute.

Used only by the tests, on small tables, as an independent second opinion:
it reads rows one at a time with Python's ``json`` and ``re`` modules and
shares no code with the library.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

JSON_SPACE = " \t\r\n"


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct_by_seq(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


def _spell(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return repr(v) if isinstance(v, float) else str(v)


def _no_constants(name):
    raise ValueError(name)


def decode(value: bytes | None):
    """(status, text, receiver) of one payload."""
    if value is None or len(value) == 0:
        return "empty", None, None
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None, None
    if s.strip(JSON_SPACE) == "null":
        return "empty", None, None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_no_constants).raw_decode(s.lstrip(JSON_SPACE))
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    if any(k not in ("text", "receiver") for k in obj):
        return "unknown_field", None, None
    if any(isinstance(obj.get(k), (dict, list)) for k in ("text", "receiver")):
        return "bad_type", None, None
    return "ok", _spell(obj.get("text")), _spell(obj.get("receiver"))


def decoded(messages: list[dict]) -> dict[int, dict]:
    out = {}
    for r in distinct_by_seq(messages):
        status, text, receiver = decode(r["value"])
        sender = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        out[r["seq"]] = {"seq": r["seq"], "ts": r["ts"], "sender": sender, "receiver": receiver,
                         "text": text, "status": status}
    return out


def snapshot(log: list[dict], bound: int | None = None) -> dict[str, tuple]:
    """key -> (value, seq) of live keys."""
    latest = {}
    for r in log:
        if r["key"] is None or (bound is not None and r["seq"] > bound):
            continue
        if r["key"] not in latest or r["seq"] > latest[r["key"]][1]:
            latest[r["key"]] = (r["value"], r["seq"])
    return {k: v for k, v in latest.items() if v[0] is not None}


def active(term_snapshot: dict[str, tuple]) -> list[str]:
    return sorted((k for k, (v, _) in term_snapshot.items() if v == "yes"), key=lambda t: t.encode("utf-8"))


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def mask(text: str | None, terms: list[str]) -> str | None:
    if text is None:
        return None
    for t in terms:
        if t == "":
            continue
        stars = "*" * utf16_len(t)
        text = re.sub(re.escape(t), lambda _m, s=stars: s, text, flags=re.IGNORECASE | re.ASCII)
    return text


def block_key(receiver, sender) -> str:
    return f"{'null' if receiver is None else receiver}:{'null' if sender is None else sender}"


def moderate(messages, block_log, term_log) -> dict[int, dict]:
    blocks = snapshot(block_log)
    terms = active(snapshot(term_log))
    out = {}
    for seq, m in decoded(messages).items():
        if m["status"] != "ok" or block_key(m["receiver"], m["sender"]) in blocks:
            continue
        out[seq] = {**m, "text": mask(m["text"], terms)}
        del out[seq]["status"]
    return out


def moderate_asof(messages, block_log, term_log) -> dict[int, dict]:
    out = {}
    for seq, m in decoded(messages).items():
        if m["status"] != "ok":
            continue
        blocks = snapshot(block_log, seq - 1)
        if block_key(m["receiver"], m["sender"]) in blocks:
            continue
        terms = active(snapshot(term_log, seq - 1))
        out[seq] = {**m, "text": mask(m["text"], terms)}
        del out[seq]["status"]
    return out
