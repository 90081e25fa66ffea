"""Reading and writing relational databases over JDBC.

Connection settings come from the Spark configuration, never from code. Every setting that starts with
``spark.strayfinder.jdbc.`` becomes a JDBC option, and ``{database}`` in the URL is replaced with the database name::

    spark.strayfinder.jdbc.url       jdbc:mysql://db.example.com/{database}
    spark.strayfinder.jdbc.user      reader
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JDBC_CONF_PREFIX = "spark.strayfinder.jdbc."

# Each partition opens one connection, so this limits the load on the database.
DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000


def get_jdbc_options(spark: SparkSession, database: str) -> dict[str, str]:
    """Return the JDBC options for ``database``."""
    options = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONF_PREFIX)
    }
    if "url" not in options:
        raise ValueError(
            f"set {JDBC_CONF_PREFIX}url to a JDBC URL, with {{database}} for the database name"
        )
    defaults = {"fetchsize": str(JDBC_BATCH_SIZE), "batchsize": str(JDBC_BATCH_SIZE)}
    return {
        **defaults,
        **options,
        "url": options["url"].replace("{database}", database),
    }


def read_query(
    spark: SparkSession,
    database: str,
    query: str,
    split_by: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read the result of a SQL query against ``database``.

    If ``split_by`` names an integer, date or timestamp column of the result, the read is range-partitioned on
    it. The outer ranges are unbounded and nulls go to the first partition, so every row is read exactly once.
    """

    def read_jdbc(**partition_options: str) -> DataFrame:
        options = {**get_jdbc_options(spark, database), **partition_options}
        return spark.read.load(
            format="jdbc",
            dbtable=f"({query.strip().removesuffix(';')}) extract_rows",
            **options,
        )

    unpartitioned_df = read_jdbc()
    if split_by is None:
        return unpartitioned_df
    low, high = unpartitioned_df.agg(F.min(split_by), F.max(split_by)).first()
    if low is None:
        return unpartitioned_df
    return read_jdbc(
        partitionColumn=split_by,
        lowerBound=str(low),
        upperBound=str(high),
        numPartitions=str(connections),
    )


def write_database_table(
    df: DataFrame, database: str, table: str, connections: int = DEFAULT_CONNECTIONS
) -> None:
    """Write ``df`` to a new table in ``database``. Fails if the table already exists."""
    options = get_jdbc_options(df.sparkSession, database)
    df.write.save(format="jdbc", dbtable=table, numPartitions=connections, **options)
