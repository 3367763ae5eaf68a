"""Export tables to, and read them back from, an external SQL database over JDBC.

Rows go through Spark's JDBC writer: each task opens its own connection and
sends prepared-statement batches, so values are bound rather than pasted into
SQL text (quotes and commas in names are safe) and a failed batch fails the
job. The target table is created first by one DDL statement from the driver,
so that the table's key is declared in the database.

Reads split the table into ranges of a numeric column; the range bounds come
from a MIN/MAX query that runs inside the database.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _sql_type(dtype: T.DataType, text_length: int) -> str:
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return "INTEGER"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.DoubleType):
        return "DOUBLE"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, T.TimestampType):
        return "TIMESTAMP"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.StringType):
        return f"VARCHAR({text_length})"
    raise TypeError(f"no SQL column type for {dtype}")


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def quoting_of(spark: SparkSession, url: str) -> Callable[[str], str]:
    """How the database at ``url`` quotes names, by Spark's dialect for it."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier


def create_table_ddl(schema: T.StructType, table: str, key: list[str], text_length: int = 1000,
                     quote: Callable[[str], str] = _quote) -> str:
    """``CREATE TABLE`` text with the column types of ``schema`` and ``key`` as primary key."""
    columns = [
        f"{quote(f.name)} {_sql_type(f.dataType, text_length)}" + (" NOT NULL" if f.name in key else "")
        for f in schema.fields
    ]
    if key:
        columns.append(f"PRIMARY KEY ({', '.join(quote(k) for k in key)})")
    return f"CREATE TABLE {table} ({', '.join(columns)})"


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run DDL statements on one driver-side connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        for sql in statements:
            statement = connection.createStatement()
            try:
                statement.execute(sql)
            finally:
                statement.close()
    finally:
        connection.close()


def replace_table(spark: SparkSession, df: DataFrame, url: str, table: str, key: list[str],
                  properties: dict[str, str] | None = None, batch_size: int = 100,
                  max_connections: int | None = None, text_length: int = 1000) -> None:
    """Replace ``table`` in the database with the rows of ``df``, its key declared.

    ``max_connections`` caps how many tasks write at once (``numPartitions``). The
    database must know ``DROP TABLE IF EXISTS``.
    """
    props = dict(properties or {})
    create = create_table_ddl(df.schema, table, key, text_length, quoting_of(spark, url))
    _execute(spark, url, props, [f"DROP TABLE IF EXISTS {table}", create])
    writer = df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), **props)
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    writer.mode("append").save()


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int = 4,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    Spark's range reads give the first range everything below its upper bound
    (nulls included) and the last everything from its lower bound up, so no
    row is missed or read twice at the edges.
    """
    props = dict(properties or {})
    column = quoting_of(spark, url)(partition_column)
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    bounds = spark.read.format("jdbc").options(url=url, dbtable=bounds_query, **props).load().collect()[0]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds[0] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1] + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
