"""Plan and state for a single warehouse merge batch."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from stintworks.plans.merge.ids import IdPlan, IdSpan, IdShift, combine_spans
from stintworks.plans.merge.sources import Columns, RejectedTable, Sources
from stintworks.plans.merge.spec import decode_source


@dataclass(frozen=True)
class Batch:
    """A merge plan that, once completed, becomes the starting state for the next merge.

    `stores` lists each store's last known path, indexed by the `source_store` value of its rows.
    `added` holds this batch's id spans per table and source; `merged` holds those of all batches.
    """

    number: int = 0
    all_text: bool = False
    keep_free_ids: bool = False
    columns: dict[str, Columns] = field(default_factory=dict)
    stores: list[str] = field(default_factory=list)
    id_plans: dict[str, IdPlan] = field(default_factory=dict)
    added: list[IdSpan] = field(default_factory=list)
    merged: list[IdSpan] = field(default_factory=list)
    refusals: list[RejectedTable] = field(default_factory=list)

    @classmethod
    def from_record(cls, record: dict) -> Batch:
        plans = {
            table: IdPlan([IdShift(*shift) for shift in shifts], *rest)
            for table, (shifts, *rest) in record["id_plans"].items()
        }
        item_types = {"added": IdSpan, "merged": IdSpan, "refusals": RejectedTable}
        parsed = {
            name: [item_type(*item) for item in record[name]]
            for name, item_type in item_types.items()
        }
        return cls(**record | parsed | {"id_plans": plans})

    @property
    def rows_read(self) -> list[dict]:
        """The `table_name`, `season` and `rows` count for each table and source in this batch."""
        return [
            {
                "table_name": span.table,
                "season": decode_source(span.source).season,
                "rows": span.rows,
            }
            for span in self.added
        ]

    def record(self) -> dict:
        return asdict(self)

    def digest(self) -> str:
        """Return a hash that matches between two runs exactly when one can reuse the other's tables."""
        return hashlib.sha256(
            json.dumps(self.record(), sort_keys=True).encode()
        ).hexdigest()

    def followed_by(self, sources: Sources, added: Sequence[IdSpan]) -> Batch:
        """Return the next batch, which merges the `added` spans from `sources`."""
        id_plans = {
            table: self.id_plans.get(table, IdPlan()).extended(
                [span for span in added if span.table == table]
            )
            for table in ([] if self.keep_free_ids else sources.columns)
        }
        current_roots = {number: store.root for number, store in sources.stores.items()}
        roots = dict(enumerate(self.stores)) | current_roots
        return replace(
            self,
            number=self.number + 1,
            columns=sources.columns,
            stores=[roots[number] for number in range(len(roots))],
            id_plans=id_plans,
            added=list(added),
            merged=combine_spans([*self.merged, *added]),
            refusals=sources.refusals,
        )
