"""Strategy maps: what each stage should do to which column, in which order.

Maps come from users (an overrides table with one row per entry) or from the rule
tables in :mod:`prepforge.plans.recommend`. A map is an ordered list of
``(position, column, strategy)``; table-wide stages (reduction, sampling) use the
column name ``all`` or the target's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGES = ["imputation", "outliers", "encoding", "scaling", "reduction", "sampling"]
ALL_STAGES = ["profiling", *STAGES]

StrategyMap = list[tuple[int, str, str]]


def maps_for_job(overrides: DataFrame, job_id: int) -> dict[str, StrategyMap]:
    """The ordered maps of one job from an overrides table
    ``(job_id, stage, step_no, column_name, strategy)``.

    A repeated ``(job_id, stage, step_no)`` row is a copy and is taken once.
    """
    rows = (
        overrides.where(F.col("job_id") == F.lit(job_id))
        .select("stage", "step_no", "column_name", "strategy")
        .distinct()
        .collect()
    )
    maps: dict[str, StrategyMap] = {}
    seen = set()
    for r in sorted(rows, key=lambda r: (r["stage"], r["step_no"], r["column_name"], r["strategy"])):
        k = (r["stage"], r["step_no"])
        if k in seen:
            continue
        seen.add(k)
        maps.setdefault(r["stage"], []).append((int(r["step_no"]), r["column_name"], r["strategy"]))
    return maps


def table_wide_strategy(entries: StrategyMap | None) -> str | None:
    """The strategy of a table-wide stage map (its first entry), or None."""
    if not entries:
        return None
    return entries[0][2]
