"""Resumable month-end rollover that skips completed steps on restart."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.conversion import Rates
from tallyhouse.periods import closing_period, open_periods
from tallyhouse.plans.closing import archive_month, drop_closing_month
from tallyhouse.plans.refresh import daily_refresh
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import require_workbooks

ARCHIVE, RELEASE, REFRESH = STEPS = ("archive", "release", "refresh")


def roll_over(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    as_of: date,
    run_id: str,
    stop_after: str | None = None,
) -> list[str]:
    """Close the old month, rebuild the two open months, and return the steps that this call executed.

    The order matters: a refresh drops the closing month from the open tier, so without archiving
    first that month would be missing from the views.

    Args:
        run_id: Identifies the run. Each completed step writes a success marker under it, and a restart
            with the same id resumes at the first step without one. A new id reruns all steps.
        stop_after: One of `STEPS` after which to stop, e.g. to sign off the archived month first.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(f"a run id is a plain name, not {run_id!r}")
    if stop_after not in (None, *STEPS):
        raise ValueError(f"stop_after must be one of {STEPS}, not {stop_after!r}")
    require_workbooks(files, [closing_period(as_of), *open_periods(as_of)])

    steps = {
        ARCHIVE: lambda: archive_month(files, rates, warehouse, as_of),
        RELEASE: lambda: drop_closing_month(warehouse, as_of),
        REFRESH: lambda: daily_refresh(files, rates, warehouse, as_of),
    }
    marker_dir = warehouse.root / "rollovers" / as_of.isoformat() / run_id
    executed_steps = []
    for name, step in steps.items():
        if not (marker_dir / name).exists():
            step()
            (marker_dir / name).touch()
            executed_steps.append(name)
        if name == stop_after:
            break
    return executed_steps
