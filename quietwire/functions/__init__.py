"""Column expressions: block keys, ASCII folding, UTF-16 lengths, literal patterns."""

from quietwire.functions.text import (
    ascii_lower,
    block_key,
    count_char,
    has_colon,
    java_literal_pattern,
    key_receiver,
    key_sender,
    literal_pattern_col,
    mask_of,
    strip_edges,
    utf16_length,
)

__all__ = [
    "ascii_lower", "block_key", "count_char", "has_colon", "java_literal_pattern",
    "key_receiver", "key_sender", "literal_pattern_col", "mask_of", "strip_edges",
    "utf16_length",
]
