"""Readers for the raw feeds.

Feeds arrive either as typed tables (Parquet, one table per name under a
root folder) or as CSV files with a header row. Readers only declare the
scan; Spark splits the files and prunes columns as later plans need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiermart.sources.schemas import BRONZE_SCHEMAS

FEED_NAMES = tuple(BRONZE_SCHEMAS)

# Marker the CSV parser substitutes for an unquoted empty field, which Spark
# then reads as NULL; a quoted empty field stays an empty string.
UNQUOTED_EMPTY = "\u0000"


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def read_feed_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Lazily scan one feed table stored as ``<root>/<name>.<fmt>``.

    The feed's declared schema is given to the reader, so no job is spent
    inferring it, and a file whose column types differ fails the scan.
    """
    return spark.read.format(fmt).schema(BRONZE_SCHEMAS[name]).load(_join(root, f"{name}.{fmt}"))


def read_feed_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Lazily scan the six feed tables stored as ``<root>/<name>.<fmt>``."""
    return {name: read_feed_table(spark, root, name, fmt) for name in FEED_NAMES}


def _one_record_per_line(spark: SparkSession, path: str, columns: int) -> bool:
    """Whether every line under ``path`` is a whole record of ``columns`` fields, so that files can be split between lines.

    A quoted field that goes on after its line leaves a quote open or a line short of fields. Lines of
    white space only are left to the slower reader, as the other one drops them.
    """
    field = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
    record = rf"\A(?=[\x00-\x20]*+[^\x00-\x20]){field}(?:,{field}){{{columns - 1}}}\z"
    lines = spark.read.text(path)
    return lines.where((F.col("value") != "") & ~F.col("value").rlike(record)).isEmpty()


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read comma-separated text into declared types, binding fields by position.

    The header row is skipped, padding is kept, an empty field is NULL (a
    quoted empty field is the empty string) and a
    field that does not parse as its type fails the read (``FAILFAST``).
    Column names come from ``schema``, never from the header. Quoted fields may
    hold line breaks. A first pass looks for them: without any, large files are read by
    several tasks, else each file by one. Where records end in CR LF, such a break
    inside a field is read as LF; elsewhere it stays.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty field is NULL; a quoted one ("") is the empty string.
        .option("nullValue", UNQUOTED_EMPTY)
        # A quote inside a quoted field is written twice.
        .option("escape", '"')
        .option("multiLine", not _one_record_per_line(spark, path, len(schema)))
        .csv(path)
    )


def read_inferred_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read a CSV feed from any Spark-readable location, with names from the
    header and inferred column types (two extra passes over the data)."""
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
    )
    columns = len(reader.csv(uri).columns)
    return reader.option("inferSchema", True).option("multiLine", not _one_record_per_line(spark, uri, columns)).csv(uri)
