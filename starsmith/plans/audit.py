"""Run a layer load table by table, with audit logging and support for resuming after a failure."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from starsmith.operators.frames import create_small_df
from starsmith.plans.warehouse import CONTROL, Warehouse
from starsmith.session import run_concurrently
from starsmith.sources.tables import StagedBatch, Table

log = logging.getLogger(__name__)

RowSource = Callable[[str], DataFrame]

# The status of a table after a run.
LOADED = "loaded"
SKIPPED = "skipped"  # already completed by an earlier run of the same load
FAILED = "failed"
WITHHELD = "withheld"  # written, but not published because another table failed
NOT_REACHED = "not_reached"

_AUDIT_SCHEMA = (
    "run_no int, layer string, load_time timestamp_ntz, table_name string, status string, "
    "row_count bigint, seconds double, error string"
)


class LoadFailedError(RuntimeError):
    """Raised when a table fails to load. That table and all later ones keep their previous data."""

    def __init__(self, layer: str, table_name: str):
        super().__init__(f"loading {layer}.{table_name} failed; see the load audit")
        self.table_name = table_name


def audit_table(warehouse: Warehouse) -> Table:
    """Return the audit table: a row per run and table, plus a run summary with null table_name."""
    return warehouse.table(CONTROL, "load_audit")


@dataclass
class _TableLoadState:
    """The load state of one table within a run."""

    name: str
    table: Table
    status: str = NOT_REACHED
    batch: StagedBatch | None = None
    seconds: float | None = None
    error: Exception | None = None

    def audit_entry(self) -> dict:
        return {
            "table_name": self.name,
            "status": self.status,
            "row_count": None if self.batch is None else self.batch.row_count,
            "seconds": self.seconds,
            "error": self.message(),
        }

    def message(self) -> str | None:
        return (
            None if self.error is None else f"{type(self.error).__name__}: {self.error}"
        )


class LayerLoad:
    """A resumable full refresh of a layer, which may span several runs.

    The load number is committed atomically with each table's data. A later run can therefore
    identify completed tables from storage alone, even if the earlier run was killed before it
    wrote its audit records.
    """

    def __init__(
        self, warehouse: Warehouse, layer: str, load_no: int, load_time: datetime
    ):
        self.warehouse = warehouse
        self.layer = layer
        self.load_no = load_no
        self.load_time = load_time

    @classmethod
    def begin(
        cls, warehouse: Warehouse, layer: str, load_time: datetime | None
    ) -> "LayerLoad":
        """Register a new load. If `load_time` is None, use the warehouse clock."""
        audit = audit_table(warehouse)
        load_time = load_time or warehouse.now()
        load_no = audit.marks().get(layer, {}).get("load_no", 0) + 1
        audit.set_marks(
            {layer: {"load_no": load_no, "load_time": load_time.isoformat()}}
        )
        return cls(warehouse, layer, load_no, load_time)

    @classmethod
    def latest(cls, warehouse: Warehouse, layer: str) -> "LayerLoad":
        """Return the most recently started load of the layer."""
        metadata = audit_table(warehouse).marks().get(layer)
        if metadata is None:
            raise LookupError(f"no {layer} load has been started in {warehouse.root}")
        return cls(
            warehouse,
            layer,
            metadata["load_no"],
            datetime.fromisoformat(metadata["load_time"]),
        )

    def run(
        self,
        groups: Sequence[Sequence[str]],
        build_df: RowSource,
        together: bool = False,
    ) -> DataFrame:
        """Overwrite this load's pending tables in order, and return the run's audit records.

        Tables within a group are written concurrently, so that small ones do not leave the
        cluster idle. The first error stops the run, is recorded and is raised as `LoadFailedError`.
        With `together`, the tables are published in one commit once all of them are written.
        """
        start_time = time.monotonic()
        states = {
            name: _TableLoadState(name, self.warehouse.table(self.layer, name))
            for name in chain(*groups)
        }
        try:
            for group in groups:
                write_actions = (
                    partial(self._write, states[name], build_df) for name in group
                )
                for state in run_concurrently(self.warehouse.spark, *write_actions):
                    if state.error is not None:
                        raise LoadFailedError(self.layer, state.name) from state.error
                    if not together:
                        self._publish([state])
            self._publish(states.values())
        finally:
            audit_df = self._record(
                list(states.values()), time.monotonic() - start_time
            )
        return audit_df

    def _write(self, state: _TableLoadState, build_df: RowSource) -> _TableLoadState:
        if state.table.marks().get("load_no") == self.load_no:
            state.status = SKIPPED
            return state
        start_time = time.monotonic()
        try:
            state.batch, state.status = (
                state.table.write(build_df(state.name)),
                WITHHELD,
            )
        except Exception as error:
            state.error, state.status = error, FAILED
        state.seconds = time.monotonic() - start_time
        return state

    def _publish(self, states: Iterable[_TableLoadState]) -> None:
        unpublished = [state for state in states if state.status == WITHHELD]
        if not unpublished:
            return
        try:
            batches = {state.table: state.batch for state in unpublished}
            Table.publish_together(batches, {"load_no": self.load_no})
        except Exception as error:
            for state in unpublished:
                state.error, state.status = error, FAILED
            raise LoadFailedError(self.layer, unpublished[0].name) from error
        for state in unpublished:
            state.status = LOADED
            log.info(
                "%s: %d rows in %.1f s",
                state.table.path,
                state.batch.row_count,
                state.seconds,
            )

    def _record(self, states: list[_TableLoadState], seconds: float) -> DataFrame:
        audit = audit_table(self.warehouse)
        run_no = audit.marks().get("run_no", 0) + 1
        is_complete = all(state.status in (LOADED, SKIPPED) for state in states)
        run_summary = {
            "status": LOADED if is_complete else FAILED,
            "row_count": sum(
                state.batch.row_count for state in states if state.status == LOADED
            ),
            "seconds": seconds,
            "error": next(filter(None, map(_TableLoadState.message, states)), None),
        }
        entries = [
            {
                "run_no": run_no,
                "layer": self.layer,
                "load_time": self.load_time,
                **entry,
            }
            for entry in [*(state.audit_entry() for state in states), run_summary]
        ]
        audit_df = create_small_df(self.warehouse.spark, entries, _AUDIT_SCHEMA)
        audit.append_rows(audit_df, {"run_no": run_no})
        return audit_df
