"""Streaming deduplication of ingested pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per `page_id`, regardless of how often or how late duplicates arrive.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a page would be shuffled to one
    task. To limit skew, first keep one row per page and input partition, then deduplicate globally.
    """
    partially_deduplicated = pages.withColumn(
        "reader", spark_partition_id()
    ).dropDuplicates(["page_id", "reader"])
    return partially_deduplicated.drop("reader").dropDuplicates(["page_id"])
