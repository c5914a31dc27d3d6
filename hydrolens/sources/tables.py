"""Loading the three source tables with their declared types.

Tables usually arrive as Parquet exports of the sampling database; the JDBC
reader loads them straight from the database with a partitioned read.  In
both cases each column is conformed to the declared type: integer or decimal
readings become doubles, and a collection time that arrives as text is parsed
as an ISO date-time, failing the job on a value that cannot be read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolens import schemas


class SourceError(ValueError):
    """A source table is missing, lacks a declared column, or is empty."""


@dataclass(frozen=True)
class Sources:
    """The three source tables, already conformed to their schemas."""

    coletas: DataFrame
    locais: DataFrame
    fotos: DataFrame
    #: Names the place they come from; tables written from them are kept under it.
    name: str = "sources"


def parse_timestamp_ntz(col: Column, name: str) -> Column:
    """Read ``col`` as a wall-clock timestamp; an unreadable value fails the job.

    ``try_cast`` accepts the ISO forms (``2024-03-05 07:08:00``,
    ``2024-03-05T07:08``); a non-null value it cannot read raises an error
    inside the executing task, so the write that would follow never commits.
    """
    parsed = col.try_cast(T.TimestampNTZType())
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {name}: "), col))
                  ).otherwise(parsed)


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"table {table} lacks column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        source_type = present[field.name]
        col = F.col(field.name)
        if source_type == field.dataType:
            cols.append(col)
        elif isinstance(field.dataType, T.TimestampNTZType) and isinstance(source_type, T.StringType):
            cols.append(parse_timestamp_ntz(col, field.name).alias(field.name))
        else:
            cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one exported table from ``path`` (Parquet) with its declared schema."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        raise SourceError(f"cannot read table {table} at {path}: {exc}") from exc
    return conform(df, schemas.SOURCE_SCHEMAS[table], table)


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read ``coletas``, ``locais`` and ``fotos`` from ``source_dir/<table>.parquet``."""
    base = source_dir.rstrip("/")
    return Sources(*(read_table(spark, f"{base}/{t}.parquet", t)
                     for t in ("coletas", "locais", "fotos")), name=base)


def read_jdbc_sources(spark: SparkSession, url: str, num_partitions: int = 8,
                      properties: dict[str, str] | None = None) -> Sources:
    """Read the three tables from a database, each in ``num_partitions`` ranges of its id.

    The smallest and largest id of each table are asked for first.
    """
    dialect, found = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url), {}
    for table, key in (("coletas", "coleta_id"), ("locais", "local_id"), ("fotos", "coleta_id")):
        reader = spark.read.format("jdbc").options(**(properties or {})).option("url", url)
        columns = reader.option("dbtable", table.upper()).load().columns
        column = dialect.quoteIdentifier(next(c for c in columns if c.lower() == key))
        reader = spark.read.format("jdbc").options(**(properties or {})).option("url", url)
        low, high = reader.option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table.upper()}").load().first()
        split = {} if low is None else {"partition_column": key.upper(), "lower_bound": int(low),
                                        "upper_bound": int(high) + 1, "num_partitions": num_partitions}
        found[table] = read_jdbc_table(spark, url, table, **split, properties=properties)
    return Sources(**found, name=url)


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a source table from a relational database with a partitioned JDBC scan.

    ``partition_column`` (normally the table's id) with its bounds splits the
    read into ``num_partitions`` concurrent range queries instead of one
    connection streaming the whole table.  Database table names are upper
    case (``COLETAS``); the returned frame is conformed to the declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table.upper())
    reader = reader.option("preferTimestampNTZ", "true")
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise SourceError("a partitioned read needs both bounds and the number of partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return conform(renamed, schemas.SOURCE_SCHEMAS[table.lower()], table.lower())


def source_row_counts(sources: Sources) -> DataFrame:
    """One row per source table with its row count, repeats and nulls included.

    The three counts run as one job: each scan only counts (no column is
    read), and the union is combined into a three-row result.
    """
    parts = [df.select(F.lit(name).alias("tabela")).groupBy("tabela").count()
             for name, df in (("coletas", sources.coletas), ("locais", sources.locais),
                              ("fotos", sources.fotos))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("tabela", F.col("count").cast("long").alias("linhas"))


def parse_timestamps(coletas: DataFrame) -> DataFrame:
    """``coleta_id`` and ``data_hora`` as a timestamp without time zone.

    A timestamp column passes through unchanged (same wall-clock value); a
    text column is parsed and any unreadable non-null value fails the job.
    """
    source_type = coletas.schema["data_hora"].dataType
    col = F.col("data_hora")
    if isinstance(source_type, T.StringType):
        ts = parse_timestamp_ntz(col, "data_hora")
    elif isinstance(source_type, T.TimestampNTZType):
        ts = col
    else:
        ts = col.cast(T.TimestampNTZType())
    return coletas.select("coleta_id", ts.alias("data_hora"))


def require_rows(df: DataFrame, what: str = "sample view") -> DataFrame:
    """Return ``df`` unchanged, or fail when it has no rows.

    Only one row is read to decide (the scan stops at the first row found).
    A later filter that leaves nothing is not an error; this guards loads.
    """
    if df.isEmpty():
        raise SourceError(f"the loaded {what} has no rows")
    return df
