"""The CSV dialect for dashboard exports: RFC 4180 quoting, UTC timestamps and text preserved verbatim."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.schemas import TableSpec

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the reader from auto-detecting one and normalizing line breaks inside quotes.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so this also limits the input size of each read task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV part files, each with a header. Nulls and empty strings are both written as empty fields."""
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, emptyValue="")


def read_csv(spark: SparkSession, spec: TableSpec, *paths: str) -> DataFrame:
    """Read files in this dialect with the schema of `spec`, failing on a mismatched header or malformed record."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(spec.ddl)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(list(paths))
    )
