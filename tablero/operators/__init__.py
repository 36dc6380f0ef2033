"""Generic panel operators: resampling, alignment, windows and deflation.

Every operator takes entity ``keys`` and a ``period`` column, so the same code
builds one panel or a million; Spark partitions the work along the keys.
"""

from tablero.operators.align import complete_grid, merge_prefer_new, pivot_measures, unpivot_measures
from tablero.operators.resample import (
    coverage,
    dedup_keep_first,
    last_non_null,
    latest_value,
    resample_last,
    upsert_keep_last,
)
from tablero.operators.windows import (
    chain_index,
    forward_fill,
    pct_change,
    rebase_to_latest,
    retain_latest,
    shift_periods,
)

__all__ = [
    "chain_index",
    "complete_grid",
    "coverage",
    "dedup_keep_first",
    "forward_fill",
    "last_non_null",
    "latest_value",
    "merge_prefer_new",
    "pct_change",
    "pivot_measures",
    "rebase_to_latest",
    "resample_last",
    "retain_latest",
    "shift_periods",
    "unpivot_measures",
    "upsert_keep_last",
]
