"""Comparing text while ignoring case and accents.

Two spellings are one value when their canonical (NFD) decompositions, with
combining marks removed and case folded, are equal. Blanks, carriage returns
and every other character still count, so ``Fiver`` and ``Fiver `` stay
apart while ``México`` and ``MEXICO`` merge.

The fold runs in Python, so callers apply it to the *distinct* spellings of a
column (a small table) and join the result back, never to every row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """The comparison key of one spelling."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed
                       if not unicodedata.category(ch).startswith("M"))
    return stripped.casefold()


def fold_spelling(values: Column | str) -> Column:
    """Vectorised :func:`fold_text` over Arrow batches of spellings.

    The batch function is built here, self-contained, so executors need only
    the standard library to run it.
    """
    def fold_batch(batch):
        import unicodedata as ud

        def fold(value):
            decomposed = ud.normalize("NFD", value)
            return "".join(ch for ch in decomposed
                           if not ud.category(ch).startswith("M")).casefold()
        return batch.map(fold, na_action="ignore")

    # Marked non-deterministic so the optimizer never moves the fold below
    # the aggregation that reduces rows to distinct spellings.
    udf = F.pandas_udf(fold_batch, T.StringType()).asNondeterministic()
    return udf(F.col(values) if isinstance(values, str) else values)
