"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside the
JVM and inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters, the only characters whose case is ignored when a forbidden
# term is matched (non-ASCII letters such as Cyrillic or accented ones must
# match exactly).
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# White space that the validation jobs strip from rule keys: space, tab,
# carriage return and line feed (the JSON white-space characters).
EDGE_SPACE = " \t\r\n"

# How a missing sender or receiver is written inside a block key.
NULL_NAME = "null"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(col, F.lit(EDGE_SPACE))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def count_char(col: Column, ch: str) -> Column:
    """How many times the single character ``ch`` occurs in ``col``."""
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("int")


def block_key(receiver: Column, sender: Column) -> Column:
    """The directional key ``receiver:sender`` under which a block is stored.

    A missing name is written as the four letters ``null``; nothing is
    escaped, trimmed or case-folded, so different pairs can share a key.
    """
    return F.concat(F.coalesce(receiver, F.lit(NULL_NAME)), F.lit(":"),
                    F.coalesce(sender, F.lit(NULL_NAME)))


def has_colon(key: Column) -> Column:
    return F.instr(key, ":") > 0


def key_receiver(key: Column) -> Column:
    """The part of a block key before its first colon."""
    return F.substring_index(key, ":", 1)


def key_sender(key: Column) -> Column:
    """The part of a block key after its first colon."""
    return key.substr(F.instr(key, ":") + 1, F.lit(1 << 30))


def java_literal_pattern(term: str) -> str:
    """A regex that matches ``term`` literally, ignoring ASCII case only.

    Quoting follows the JDK's ``\\Q...\\E`` convention, splitting any ``\\E``
    inside the term so it cannot end the quote early.  Without the
    UNICODE_CASE flag the JDK folds ASCII letters only.
    """
    return "(?i)\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def literal_pattern_col(term: Column) -> Column:
    """Column version of :func:`java_literal_pattern` for terms held in data."""
    return F.concat(F.lit("(?i)\\Q"),
                    F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                    F.lit("\\E"))


def mask_of(term: Column) -> Column:
    """As many asterisks as the term has UTF-16 code units."""
    return F.repeat(F.lit("*"), utf16_length(term))
