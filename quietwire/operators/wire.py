"""JSON wire format of chat messages: decode, validate, quarantine, encode.

A record's key is the sender's name (UTF-8 bytes) and its value a JSON object
with exactly two string fields, ``text`` and ``receiver``.  Decoding gives
every record one status, the first that applies:

- ``empty``: no payload (null, zero bytes or the JSON literal ``null``);
- ``malformed``: not UTF-8, or not starting with one complete JSON object
  (anything after the object is ignored);
- ``unknown_field``: a field other than exactly ``text`` or ``receiver``;
- ``bad_type``: ``text`` or ``receiver`` holds an object or an array;
- ``ok``: otherwise.  Missing or null fields decode to null, numbers and
  booleans to their JSON spelling.

Everything is done with Spark's JSON functions.  Most payloads hold nothing but
the two fields as strings, which one pattern tells, and are parsed once.  The others
are also checked for field names, nested values and the spelling of numbers.  Records
are expected to be de-duplicated by ``seq`` by the caller where that matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"

REJECTED = (MALFORMED, UNKNOWN_FIELD, BAD_TYPE)
STATUSES = (OK, EMPTY, MALFORMED, UNKNOWN_FIELD, BAD_TYPE)

MESSAGE_FIELDS = ("text", "receiver")

_CORRUPT = "_corrupt_payload"
_PARSE_SCHEMA = f"text STRING, receiver STRING, {_CORRUPT} STRING"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
_JSON_SPACE = " \t\r\n"
# An object of at most two fields, known ones with strings; escapes are replaced before.
_GAP = r"[ \t\r\n]*+"
_STRINGS_ONLY = rf'^{_GAP}\{{(?:{_GAP},?{_GAP}"(?:{"|".join(MESSAGE_FIELDS)})"{_GAP}:{_GAP}"[^"]*+"){{0,2}}{_GAP}\}}'


def _kinds(payload: Column) -> list[Column]:
    """The exact types of both fields' winning values; null where VARIANT refuses a value."""
    typed = F.from_json(payload, "text VARIANT, receiver VARIANT")
    return [F.schema_of_variant(typed[f]) for f in MESSAGE_FIELDS]


def _nested(payload: Column, maybe: list[Column]) -> list[Column]:
    """Whether each field holds an object or array, given whether its text looks like one."""
    # Where VARIANT refuses such a value, it is an object that repeats a name.
    return [m & F.coalesce(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(True))
            for m, k in zip(maybe, _kinds(payload), strict=True)]


_NUMBER = r"-?[0-9][0-9.eE+-]*"


def _spelled(payload: Column, field: str) -> Column:
    """A parsed field; a number as the payload spells it, which parsing would normalise."""
    value = F.col("__parsed")[field]
    number = F.replace(value, F.lit('"'), F.lit("")).try_cast("double")  # too large a number is parsed as "Infinity"
    name = "".join(rf"(?:{c}|\\u00{ord(c):x})" for c in field)
    tokens = F.regexp_extract_all(payload, F.lit(rf'[{{,]\s*"{name}"\s*:\s*({_NUMBER})\s*(?=[,}}])'), 1)
    # A nested field may have the same name: the token must also be the parsed number.
    equal = F.filter(tokens, lambda t: t.try_cast("double") == number)
    is_string = F.coalesce(_kinds(payload)[MESSAGE_FIELDS.index(field)] == "STRING", F.lit(False))
    return F.when(value.rlike(rf'^({_NUMBER}|"-?Infinity")$') & (F.size(equal) > 0) & ~is_string,
                  F.try_element_at(equal, F.lit(-1))).otherwise(value)


def _strings_only(payload: Column) -> Column:
    """Whether a parsed payload has no field but ``text`` and ``receiver``, and only strings in them."""
    # A name with an escape no longer reads as a known one, and gets the full check.
    unescaped = F.when(F.contains(payload, F.lit("\\")), F.regexp_replace(payload, r"\\.", "_")).otherwise(payload)
    return F.coalesce(unescaped.rlike(_STRINGS_ONLY) & F.is_valid_utf8(payload), F.lit(False))


def evaluated_once(expensive: Column) -> Column:
    """Evaluate ``expensive`` exactly once per row, where it is projected.

    The optimizer copies deterministic expressions into every filter it
    pushes below a projection, so a filter on the decode status would parse
    each payload a second time.  Guarding the expression with an
    always-true, non-deterministic condition keeps it in its projection.
    """
    return F.when(F.spark_partition_id() >= 0, expensive)


def decode_records(raw: DataFrame, ignore_unknown: bool = False, rejected_receivers: bool = False) -> DataFrame:
    """Add ``sender, receiver, text, status`` to raw records.

    With ``ignore_unknown`` fields other than ``text`` and ``receiver`` are
    skipped, whatever they hold, and no record is ``unknown_field``.

    With ``rejected_receivers`` the receiver is also given for ``unknown_field`` and
    ``bad_type`` records, unless it is an object or array itself.

    The raw columns (``key``, ``value`` and any others) are kept so that
    rejected records can be quarantined byte for byte.  Each payload is
    parsed once.  Field names are listed, and types and numbers checked, only
    where a payload holds more than the two fields as strings.
    """
    payload = F.col("value").cast("string")
    parsed = F.col("__parsed")
    probed = raw.select("*", evaluated_once(F.from_json(payload, _PARSE_SCHEMA, _PARSE_OPTIONS)).alias("__parsed"))
    whole = parsed.isNotNull() & parsed[_CORRUPT].isNull()
    probed = probed.withColumn("__simple", evaluated_once(whole & _strings_only(payload)))
    simple = F.col("__simple")
    # An object or array comes out of the parser as its JSON text; only such values need the exact check.
    maybe = [F.coalesce(parsed[f].rlike(r"^[\[{]"), F.lit(False)) for f in MESSAGE_FIELDS]
    nested = F.when(maybe[0] | maybe[1], F.array(*_nested(payload, maybe)))
    probed = probed.select("*", evaluated_once(F.when(~simple, F.json_object_keys(payload))).alias("__keys"),
                           evaluated_once(F.when(~simple, nested)).alias("__nested"))
    status = (
        F.when(simple, F.lit(OK))
        .when(F.col("value").isNull() | (F.octet_length("value") == 0), F.lit(EMPTY))
        .when(F.btrim(payload, F.lit(_JSON_SPACE)) == "null", F.lit(EMPTY))
        .when(~F.is_valid_utf8(payload), F.lit(MALFORMED))
        .when(~whole | F.col("__keys").isNull(), F.lit(MALFORMED))
        .when(F.lit(not ignore_unknown) & F.exists("__keys", lambda k: ~k.isin(*MESSAGE_FIELDS)), F.lit(UNKNOWN_FIELD))
        .when(F.coalesce(F.array_contains("__nested", True), F.lit(False)), F.lit(BAD_TYPE))
        .otherwise(F.lit(OK))
    )
    is_ok = F.col("status") == OK
    addressed = is_ok
    if rejected_receivers:
        addressed = F.col("status").isin(OK, UNKNOWN_FIELD, BAD_TYPE) & ~F.coalesce(F.col("__nested")[1], F.lit(False))

    def field(name: str, shown: Column) -> Column:
        return F.when(simple, parsed[name]).when(shown, _spelled(payload, name))

    return (
        probed.withColumn("status", status)
        .withColumn("sender", F.col("key").cast("string"))
        .withColumn("receiver", field("receiver", addressed))
        .withColumn("text", field("text", is_ok))
        .drop("__parsed", "__simple", "__keys", "__nested")
    )


def fail_on_rejects(decoded: DataFrame) -> DataFrame:
    """Stop the job at the first record that cannot be decoded (fail-fast mode)."""
    bad = F.col("status").isin(*REJECTED)
    message = F.format_string("undecodable record at seq %d: %s", F.col("seq"), F.col("status"))
    return decoded.withColumn("status", F.when(bad, F.raise_error(message)).otherwise(F.col("status")))


def decode_messages(raw: DataFrame, on_error: str = "keep") -> DataFrame:
    """Decode records into ``seq, ts, sender, receiver, text, status``.

    ``on_error`` is ``"keep"`` (every record, with its status) or ``"fail"``
    (raise at the first malformed, unknown_field or bad_type record).  The
    caller removes repeated ``seq`` values where it needs them removed.
    """
    decoded = decode_records(raw)
    if on_error == "fail":
        decoded = fail_on_rejects(decoded)
    elif on_error != "keep":
        raise ValueError(f"on_error must be 'keep' or 'fail', not {on_error!r}")
    return decoded.select("seq", "ts", "sender", "receiver", "text", "status")


def ok_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == OK)


def reject_records(raw: DataFrame) -> DataFrame:
    """Records whose payload cannot be decoded, bytes unchanged, with status.

    Filters before any shuffle; callers remove repeated ``seq`` values on the
    (small) result.
    """
    return (decode_records(raw).where(F.col("status").isin(*REJECTED))
            .select("seq", "ts", "key", "value", "status"))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Turn messages back into keyed records: ``seq, key, value`` (JSON text).

    The value always has ``text`` then ``receiver``, with nulls written out.
    """
    payload = F.to_json(F.struct(F.col("text"), F.col("receiver")), {"ignoreNullFields": "false"})
    return messages.select("seq", F.col("sender").alias("key"), payload.alias("value"))
