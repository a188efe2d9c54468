"""Shared pieces of the data-changing stages.

A stage is fitted from an ordered list of ``(column, strategy)`` entries into a
:class:`StageModel`: plain fitted values (fills, fences, shifts, vocabularies) that
turn into column expressions, filters and joins when the model is applied. Models
are JSON-serialisable, so a fitted recipe can be saved and applied to new data or to
a stream without refitting.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

APPLIED = "applied"
IGNORED = "ignored"


@dataclass
class Entry:
    """One strategy entry of a stage map and what was fitted for it."""

    column: str
    strategy: str
    position: int
    status: str = APPLIED
    params: dict = field(default_factory=dict)

    def to_dict(self) -> dict:
        return asdict(self)

    @staticmethod
    def from_dict(d: dict) -> "Entry":
        return Entry(d["column"], d["strategy"], int(d["position"]), d.get("status", APPLIED), dict(d.get("params", {})))


def entries_from(strategies, df_columns: list[str], menu: set[str]) -> list[Entry]:
    """Turn an ordered strategy map into entries; unknown columns or strategies are
    kept in the list but marked ignored, so the audit can show them."""
    if isinstance(strategies, dict):
        items = list(strategies.items())
    else:
        items = list(strategies)
    entries = []
    for i, item in enumerate(items):
        if len(item) == 3:
            pos, column, strategy = item
        else:
            column, strategy = item
            pos = i + 1
        e = Entry(column, strategy, int(pos))
        if column not in df_columns or strategy not in menu:
            e.status = IGNORED
        entries.append(e)
    return entries


class StageModel:
    """A fitted stage: ``apply`` rebuilds the stage's transformation from fitted values."""

    stage = "stage"

    def __init__(self, entries: list[Entry]):
        self.entries = entries

    def applied(self) -> list[Entry]:
        return [e for e in self.entries if e.status == APPLIED]

    def apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def to_dict(self) -> dict:
        return {"stage": self.stage, "entries": [e.to_dict() for e in self.entries]}
