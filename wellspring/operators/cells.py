"""Newest-wins selection of indicator cells.

A cell (for example area, category and year) receives a record from every export
that re-sends it. The winner is the largest record under an ordering such as
(export time of its file, line, record id). The choice is a max-by aggregate:
it is commutative, associative and idempotent, so map-side partial aggregation
collapses hot cells before the shuffle, copies of a record collapse for free, and
merging batches in any order or twice gives the same winners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINNER_ORDER: tuple[str, ...] = ("exported_at", "line_no", "record_id")


def newest_wins(df: DataFrame, cell: Sequence[str], order: Sequence[str] = WINNER_ORDER,
                payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``cell``: the record that is largest by ``order``; returns cell, order and payload columns.

    The ordering columns must be non-null and, taken together with the cell, unique per record.
    """
    fields = [F.col(c) for c in list(order) + [p for p in payload if p not in order]]
    win = F.max(F.struct(*fields)).alias("_w")
    out = df.groupBy(*cell).agg(win)
    return out.select(*cell, "_w.*")
