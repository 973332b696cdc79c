"""Quality gate state, which controls whether a warehouse's cleaned tables may feed the wide table and gold."""

from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse


class ClosedGateError(RuntimeError):
    """Raised when building the wide table from cleaned tables that have not passed their quality rules."""


def gate_closed_flag(warehouse: Warehouse) -> files.FlagFile:
    """Return the flag file that a gated job sets before refreshing the cleaned tables and clears once they pass."""
    return files.FlagFile(warehouse.spark, f"{warehouse.root}/_progress/gate-is-closed")
