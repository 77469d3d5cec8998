"""Session catalog helpers for SQL quoting, databases and table metadata."""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from roadflow.folders import create_scratch_folder, generate_unique_name

DEFAULT_DATABASE = "traffic"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def default_table_name(job_name: str) -> str:
    """Derive a job's default table name from the job name."""
    return job_name.replace("-", "_")


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_multipart_name(name: str) -> str:
    return ".".join(map(identifier, name.split(".")))


def qualified_table_name(database: str, table: str) -> str:
    return f"{_quote_multipart_name(database)}.{identifier(table)}"


def partition_clause(partition: str) -> str:
    """Convert a path such as `day=2024-03-04` to a PARTITION clause. An empty path means the whole table."""
    pairs = (map(unquote, level.split("=")) for level in partition.split("/") if level)
    specs = [
        f"{identifier(c)} = {'NULL' if v == _NULL_PARTITION else quote_literal(v)}"
        for c, v in pairs
    ]
    return f"PARTITION ({', '.join(specs)})" if specs else ""


def describe(spark: SparkSession, name: str, partition: str = "") -> dict:
    """Return the catalog metadata for a table or one of its partitions."""
    [[metadata_json]] = spark.sql(
        f"DESCRIBE TABLE EXTENDED {name} {partition_clause(partition)} AS JSON"
    ).collect()
    return json.loads(metadata_json)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create a database, optionally named `catalog.database`, if it does not exist and return its name."""
    location_clause = f" LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_multipart_name(database)}{location_clause}"
    )
    return database


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named, empty database in the shared scratch space and return its name."""
    return create_database(
        spark,
        f"{prefix}_{generate_unique_name()}",
        create_scratch_folder(spark, prefix).path,
    )


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Refresh and read a table so that the latest writes are visible."""
    spark.catalog.refreshTable(qualified_table_name(database, table))
    return spark.table(qualified_table_name(database, table))
