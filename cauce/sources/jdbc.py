"""Relational tables over JDBC, read in parallel partitions.

A plain JDBC read runs in a single task; passing a numeric partition column with
bounds splits the table into ``num_partitions`` range queries that executors run
side by side. MariaDB zero dates and tinyint flags are normalised by URL flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# URL flags that make MariaDB/MySQL return zero dates as null and tinyint(1) as an integer.
MARIADB_URL_FLAGS = {
    "zeroDateTimeBehavior": "convertToNull",
    "tinyInt1isBit": "false",
    "serverTimezone": "UTC",
}


def with_url_flags(url: str, flags: dict[str, str] = MARIADB_URL_FLAGS) -> str:
    sep = "&" if "?" in url else "?"
    return url + sep + "&".join(f"{k}={v}" for k, v in flags.items())


def jdbc_options(
    url: str,
    table: str,
    user: str,
    password: str,
    driver: str | None = None,
    fetchsize: int = 1000,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "user": user, "password": password, "fetchsize": str(fetchsize)}
    if driver:
        opts["driver"] = driver
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(spark: SparkSession, **kwargs) -> DataFrame:
    """Read a table (or a parenthesised subquery as ``table``); errors propagate and fail the job."""
    return spark.read.format("jdbc").options(**jdbc_options(**kwargs)).load()


def newest_rows_subquery(table: str, time_column: str, key_column: str, n: int) -> str:
    """A top-n subquery that runs inside the database; a DataFrame limit is not pushed into plain JDBC."""
    return (
        f"(SELECT * FROM {table} ORDER BY {time_column} IS NULL, {time_column} DESC, "
        f"{key_column} DESC LIMIT {int(n)}) AS newest"
    )


def write_jdbc(df: DataFrame, url: str, table: str, user: str, password: str, driver: str | None = None, mode: str = "append") -> None:
    opts = {"url": url, "dbtable": table, "user": user, "password": password}
    if driver:
        opts["driver"] = driver
    df.write.format("jdbc").options(**opts).mode(mode).save()
