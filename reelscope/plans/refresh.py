"""End-to-end pipeline, from landed pages to the CSV export."""

from pyspark.sql import SparkSession

from reelscope.operators.extraction import DEFAULT_CRAWL_LIMITS, CrawlLimits
from reelscope.plans.enrich import enrich
from reelscope.plans.export import export
from reelscope.plans.load import ingest
from reelscope.plans.maintain import compact
from reelscope.plans.result import JobResult


def full_refresh(
    spark: SparkSession,
    pages_dir: str,
    tables_dir: str,
    lexicon_path: str,
    output_dir: str,
    caps: CrawlLimits = DEFAULT_CRAWL_LIMITS,
) -> JobResult:
    """Ingest, score and export, in that order, and return the final state of the tables.

    This is the nightly job. It loads only new crawls, scores only unscored comments, and exports the current rows
    to the same four CSV locations. Each stage rewrites only the files with changes. Small files are compacted
    before the export if enough have accumulated.

    A failed stage stops the pipeline and keeps what earlier stages published. Every stage is idempotent, so a
    restart produces the same tables as an uninterrupted run.
    """
    loaded = ingest(spark, pages_dir, tables_dir, caps)
    enriched = enrich(spark, tables_dir, lexicon_path)
    compacted = compact(spark, tables_dir)
    exported = export(spark, tables_dir, output_dir)
    return JobResult(
        compacted.store,
        {**loaded.reports, **enriched.reports, **compacted.reports, **exported.reports},
    )
