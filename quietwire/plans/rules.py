"""The two rule tables of the service, as the jobs consume them.

``load_rules`` reduces both changelogs to their current state (or their
state at a bound), materialises the block list once in the shared
checkpoint folder, measures it to decide whether it may be broadcast, and
collects the active terms as a checked, bounded list that is inlined into
the masking expression (or, beyond the bound, keeps them as a stored table,
which is searched through an index or, if very large, by a join).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from quietwire.operators.blocking import broadcast_ok
from quietwire.operators.changelog import latest_by_key
from pyspark.sql import Column
from pyspark.sql import functions as F

from quietwire.operators.masking import (
    ACTIVE_FLAG,
    DEFAULT_MAX_TERMS,
    TermIndex,
    TermListTooLarge,
    collect_terms,
    mask_column,
    mask_with_term_table,
    term_index,
)
from quietwire.session import materialize

# Session setting: the largest active term list inlined into plans.
MAX_INLINE_CONF = "quietwire.terms.maxInline"


@dataclass(frozen=True)
class Rules:
    """Current block list, whether it fits a broadcast, and the active terms.

    ``terms`` is the active list in masking order when it is small enough to
    inline into plans; otherwise it is None and ``term_table`` (one row per
    active term, stored) is used.
    """

    blocks: DataFrame
    broadcast_blocks: bool
    terms: list[str] | None
    term_table: DataFrame | None = None

    @cached_property
    def index(self) -> TermIndex | None:
        """The terms of ``term_table``, searched in one pass; None if they are too many for that."""
        return term_index(self.term_table)

    def require_terms(self) -> list[str]:
        """The inlined term list, for jobs that report per term."""
        if self.terms is None:
            raise TermListTooLarge("this job needs the active term list inline; it is too large")
        return self.terms

    def masked(self, df: DataFrame, src: str = "text", dst: str = "text", id_col: str = "seq") -> DataFrame:
        """``df`` with ``dst`` = M(``src``), by whichever masking path fits the term list."""
        if self.terms is not None:
            return df.withColumn(dst, mask_column(F.col(src), self.terms))
        if self.index is not None:
            return df.withColumn(dst, self.index.masked(F.col(src)))
        staged = df if src == dst else df.withColumn(dst, F.col(src))
        return mask_with_term_table(staged, self.term_table, id_col=id_col, text_col=dst)

    def mask_expr(self, text: Column) -> Column:
        return mask_column(text, self.require_terms())


def load_rules(block_log: DataFrame, term_log: DataFrame, bound: int | None = None,
               checkpoint: bool = True) -> Rules:
    """Rules from whole changelogs (optionally as they stood at ``bound``)."""
    return rules_from_snapshots(latest_by_key(block_log, bound), latest_by_key(term_log, bound), checkpoint)


def rules_from_snapshots(block_snapshot: DataFrame, term_snapshot: DataFrame, checkpoint: bool = True) -> Rules:
    """Rules from already reduced snapshots (``key, value, seq`` of live keys)."""
    blocks = block_snapshot.select("key", "value", "seq")
    if checkpoint:
        blocks = materialize(blocks)
    active = term_snapshot.where(F.col("value") == ACTIVE_FLAG).select(F.col("key").alias("term"))
    limit = int(blocks.sparkSession.conf.get(MAX_INLINE_CONF, str(DEFAULT_MAX_TERMS)))
    try:
        terms, table = collect_terms(active, max_terms=limit), None
    except TermListTooLarge:
        terms, table = None, materialize(active)
    return Rules(blocks=blocks, broadcast_blocks=broadcast_ok(blocks, ["key", "value"]), terms=terms,
                 term_table=table)
