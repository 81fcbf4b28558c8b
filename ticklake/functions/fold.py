"""The ordered pairwise fold ("pairwise average") as a distributed aggregate.

Bars average prices with ``a = first; a = (a + next) / 2`` over the values of
a group in a fixed order. That is not a mean: later values weigh more, so the
result depends on the order and cannot be merged from arbitrary parts.

Each step is an affine map, and ordered runs of steps compose. A run of values
is summarised by its length ``n``, its fold ``a``, the same fold started from
zero ``c``, and its least and greatest value. Two adjacent runs L and R combine
as ``a = a_L / 2^n_R + c_R`` and ``c = c_L / 2^n_R + c_R``.

The rows of a group are therefore dealt into blocks that follow the order (for
trades, one second and one range of trade numbers). Every block is reduced to
its summary, and each group combines the summaries of its blocks. No array
holds more than the rows of one block or one summary for each block, and no
group has to fit in one task. The result equals the one-pass fold but for
rounding in the last digit; it never leaves the range of the values, so equal
values fold to exactly that value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY = "__summary"
_ELEMENTS = "__elements"

_EMPTY = (
    "named_struct('n', 0L, 'a', CAST(NULL AS DOUBLE), 'c', 0D, "
    "'low', CAST(NULL AS DOUBLE), 'high', CAST(NULL AS DOUBLE))"
)
_ADD_VALUE = """(s, e) -> named_struct(
  'n', s.n + 1, 'a', coalesce((s.a + e.v) / 2, e.v), 'c', (s.c + e.v) / 2,
  'low', least(s.low, e.v), 'high', greatest(s.high, e.v))"""
_ADD_RUN = """(s, r) -> named_struct(
  'n', s.n + r.n, 'a', coalesce(s.a / power(2D, r.n) + r.c, r.a), 'c', s.c / power(2D, r.n) + r.c,
  'low', least(s.low, r.low), 'high', greatest(s.high, r.high))"""


def block_aggregates(
    order_cols: Sequence[str],
    value_col: str,
    last_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> list[Column]:
    """Aggregates of one block, for :func:`summarise` to finish."""
    carried = [F.col(c).alias(f"last_{i}") for i, c in enumerate(last_cols)]
    row = F.struct(*order_cols, F.col(value_col).alias("v"), *carried)
    return [
        F.collect_list(row).alias(_ELEMENTS),
        *[F.sum(c).alias(c) for c in sum_cols],
        *[F.max(c).alias(c) for c in max_cols],
    ]


def summarise(blocks: DataFrame, last_cols: Sequence[str] = ()) -> DataFrame:
    """Reduces the collected rows of each block to a summary of fixed size."""
    ordered = blocks.withColumn(_ELEMENTS, F.sort_array(_ELEMENTS))
    last = [F.element_at(_ELEMENTS, -1)[f"last_{i}"].alias(f"last_{i}") for i in range(len(last_cols))]
    run = F.expr(f"aggregate({_ELEMENTS}, {_EMPTY}, {_ADD_VALUE})")
    return ordered.withColumn(SUMMARY, F.struct(run.alias("run"), *last)).drop(_ELEMENTS)


def compose_blocks(
    blocks: DataFrame,
    group_cols: Sequence[str],
    split_cols: Sequence[str],
    last_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
    value_name: str = "value",
    count_name: str = "n",
) -> DataFrame:
    """One row per group from the summaries of its blocks, in the order of ``split_cols``."""
    groups = blocks.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(*split_cols, SUMMARY))).alias(_ELEMENTS),
        *[F.sum(c).alias(c) for c in sum_cols],
        *[F.max(c).alias(c) for c in max_cols],
    )
    runs = f"transform({_ELEMENTS}, e -> e.{SUMMARY}.run)"
    folded = groups.withColumn(SUMMARY, F.expr(f"aggregate({runs}, {_EMPTY}, {_ADD_RUN})"))
    whole = F.col(SUMMARY)
    return folded.select(
        *group_cols,
        F.least(F.greatest(whole["a"], whole["low"]), whole["high"]).alias(value_name),
        whole["n"].alias(count_name),
        *[F.element_at(_ELEMENTS, -1)[SUMMARY][f"last_{i}"].alias(c) for i, c in enumerate(last_cols)],
        *sum_cols,
        *max_cols,
    )


def pairwise_fold(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    *,
    split_cols: Sequence[str],
    last_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
    value_name: str | None = None,
    count_name: str = "n",
) -> DataFrame:
    """Ordered pairwise fold of ``value_col`` per ``group_cols``.

    Rows are ordered by ``split_cols``, then ``order_cols``, then the value.
    ``split_cols`` name the blocks; they must follow the order and keep each
    block small. ``last_cols`` take the values of the last row in the order,
    ``sum_cols`` are summed and ``max_cols`` keep their greatest value.
    """
    aggregates = block_aggregates(order_cols, value_col, last_cols, sum_cols, max_cols)
    blocks = summarise(df.groupBy(*group_cols, *split_cols).agg(*aggregates), last_cols)
    return compose_blocks(
        blocks, group_cols, split_cols, last_cols, sum_cols, max_cols, value_name or value_col, count_name
    )
