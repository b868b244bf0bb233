"""Relational sources over JDBC.

The station register and other reference tables often live in an
operational database.  These helpers read them with Spark's JDBC source:
``read_table_parallel`` splits the read into ranges of a numeric column, so
each task opens its own connection and reads one slice; ``list_tables`` runs
the database's catalogue query.  Credentials are passed as properties by the
caller and are never stored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Catalogue query listing the tables an account can read, for common databases.
CATALOG_QUERIES = {
    "oracle": "SELECT owner AS table_schema, table_name FROM all_tables",
    "postgresql": "SELECT table_schema, table_name FROM information_schema.tables",
    "derby": "SELECT s.schemaname AS table_schema, t.tablename AS table_name "
    "FROM sys.systables t JOIN sys.sysschemas s ON t.schemaid = s.schemaid WHERE t.tabletype = 'T'",
}


def jdbc_options(url: str, properties: dict[str, str] | None = None, **extra: str) -> dict[str, str]:
    opts = {"url": url}
    opts.update(properties or {})
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run one query on the database and return its result."""
    return spark.read.format("jdbc").options(**jdbc_options(url, properties, query=query)).load()


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None
) -> tuple[int, int] | None:
    """Smallest and largest value of a numeric column, computed by the database."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only decide the stride of the ranges; rows outside them are
    still read, by the first and last range.
    """
    lo, hi = bounds or column_bounds(spark, url, table, partition_column, properties) or (0, 0)
    opts = jdbc_options(
        url,
        properties,
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        fetchsize=fetch_size,
    )
    return spark.read.format("jdbc").options(**opts).load()


def list_tables(spark: SparkSession, url: str, dialect: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Tables the account can read, from the database's catalogue."""
    return read_query(spark, url, CATALOG_QUERIES[dialect], properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "error") -> None:
    df.write.format("jdbc").options(**jdbc_options(url, properties, dbtable=table)).mode(mode).save()
