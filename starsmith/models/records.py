"""Persistence of model parameters and evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from typing import ClassVar, Self

from starsmith.operators.frames import create_small_df
from starsmith.plans.warehouse import MODELS, Warehouse
from starsmith.sources.tables import Table

log = logging.getLogger(__name__)


class StoredParameters:
    """Mixin that saves and loads a dataclass of model parameters as one row matching `SCHEMA`."""

    SCHEMA: ClassVar[str]

    @classmethod
    def load(cls, table: Table) -> Self:
        """Load the most recently saved model for scoring."""
        return cls(**table.read().first().asDict())

    def save(self, table: Table) -> None:
        """Overwrite the table with this model's parameters."""
        table.full_refresh(create_small_df(table.spark, [asdict(self)], self.SCHEMA))


def evaluations(warehouse: Warehouse) -> Table:
    """Return the table with one row per training run and metric: run_no, model, measure, value."""
    return warehouse.table(MODELS, "evaluations")


def report_evaluation(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log and persist a training run's metrics so that model degradation can be detected."""
    log.info("%s: %s", model_name, dict(metrics))
    table = evaluations(warehouse)
    run = {"run_no": table.marks().get("run_no", 0) + 1}
    rows = [
        run | {"model": model_name, "measure": name, "value": metrics[name]}
        for name in metrics
    ]
    schema = "run_no int, model string, measure string, value double"
    table.append_rows(create_small_df(warehouse.spark, rows, schema), marks=run)
