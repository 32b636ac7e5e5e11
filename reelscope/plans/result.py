"""Job result type and report collection."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelscope.sources.scratch import run_concurrently
from reelscope.sources.store import Store

log = logging.getLogger(__name__)

Reports = Mapping[str, list[dict]]


@dataclass(frozen=True)
class JobResult:
    """The store a job published, its summary reports, and an optional lazy DataFrame of row-level detail."""

    store: Store
    reports: Reports = field(default_factory=dict)
    detail: DataFrame | None = None


def collect_reports(**summaries: DataFrame) -> Reports:
    """Collect, log and return every row of the summaries. Rows are held in driver memory, so pass aggregates only."""
    spark = next(iter(summaries.values())).sparkSession
    collected = run_concurrently(
        spark, (summary.collect for summary in summaries.values())
    )
    reports = {
        name: [row.asDict() for row in rows]
        for name, rows in zip(summaries, collected, strict=True)
    }
    for name, rows in reports.items():
        log.info("%s: %s", name, rows)
    return reports
