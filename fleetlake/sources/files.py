"""File sources and sinks: Parquet tables, Parquet and JSON-lines streams,
and the single-file CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole stored dataset, including one a stream sink wrote (only
    the files its commit log lists are read)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream.

    A file source needs an explicit schema and a folder (not a file); a
    ``file_glob`` such as ``device_messages.parquet`` picks files within it.
    Each file is read once; the checkpoint of the query records which.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of the dataset folder ``folder`` as a stream, whether
    it is stored as one Parquet file or as a folder of them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def text_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read lines of text files arriving in ``folder`` as a stream of
    ``value`` strings, one row per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


# Text comes back as it was written: outer white space, quotes, backslashes,
# line breaks and empty text stay, and null has a text of its own.
EXACT_CSV = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "nullValue": "\\N",
    "lineSep": "\n",
}


def write_single_csv(report: DataFrame, path: str, sort_by: list[str]) -> DataFrame:
    """Write a small report, sorted, as one CSV file with a header, replacing
    whatever was at ``path``; an empty report still gets its header line.

    Returns the written file read back with the report's schema.
    """
    report.repartition(1).sortWithinPartitions(*sort_by).write.mode("overwrite").options(**EXACT_CSV).csv(path)
    return report.sparkSession.read.schema(report.schema).options(**EXACT_CSV, multiLine=True).csv(path)


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k), or any ``n``
    rows when no order is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def _type_text(dt) -> str:
    return dt.simpleString().lower()


def dataset_schema(df: DataFrame) -> DataFrame:
    """The columns of a table as rows ``(position, column_name, data_type)``.

    Positions count from 1; types are in lower-case simple form, with struct
    fields in order, e.g. ``struct<start:timestamp,end:timestamp>``.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, _type_text(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
