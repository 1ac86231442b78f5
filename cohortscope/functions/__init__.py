"""Column expressions shared by the operators."""

from cohortscope.functions.columns import (
    month_index,
    month_start,
    pct,
    pct_half_up,
    ratio,
    repair_alias,
    stage_label,
)

__all__ = ["month_index", "month_start", "pct", "pct_half_up", "ratio", "repair_alias", "stage_label"]
