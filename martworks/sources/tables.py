"""Reading source tables and storing results in catalog namespaces.

Storage rules used by the jobs:

* ``store_if_absent`` creates a table once; a rerun leaves it as it is.
* ``store_replace`` replaces data and schema of whatever was stored under the name.
* ``store_append`` appends rows to an existing table (one writer at a time).

Every stored table is Parquet in the session catalog.  Reading a stored table
back is also how a job cuts a long lineage.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks.session import fresh_name
from martworks.sources.schemas import TABLE_SCHEMAS


class SourceTables:
    """Parquet source tables in one folder, read with their declared schemas.

    ``base_dir`` holds one ``<name>.parquet`` file or folder per table.
    Tables without a declared schema are read with the schema stored in Parquet.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


@dataclass(frozen=True)
class Layers:
    """Catalog namespaces of a layered build: raw, staging, dimensions and marts."""

    raw: str = "shop_raw"
    stage: str = "shop_stage"
    dim: str = "shop_dim"
    mart: str = "shop_mart"

    @classmethod
    def fresh(cls, label: str = "run") -> "Layers":
        """Namespaces unique to one run, so independent runs never see each other's tables."""
        base = fresh_name(label)
        return cls(raw=f"{base}_raw", stage=f"{base}_stage", dim=f"{base}_dim", mart=f"{base}_mart")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}`")


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def store_if_absent(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Create ``namespace.table`` from ``df`` unless it exists; return the stored table."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    if not table_exists(spark, name):
        df.write.mode("ignore").format("parquet").saveAsTable(name)
    return spark.table(name)


def store_replace(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Store ``df`` under ``namespace.table``, replacing data and schema of any earlier table."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def store_append(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Append ``df`` to ``namespace.table`` (created on first use); return the whole table."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    df.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)


def create_table(spark: SparkSession, namespace: str, table: str, schema_ddl: str) -> str:
    """Declare an empty typed Parquet table; fails if the name is taken."""
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet")
    return name


def insert_rows(spark: SparkSession, name: str, columns: list[str], rows: list[tuple]) -> None:
    """Append literal rows to named columns of a table (an ``INSERT ... VALUES``).

    Columns not named get NULL, as in SQL.
    """
    target = spark.table(name)
    types = {f.name: f.dataType for f in target.schema.fields}
    df = spark.createDataFrame(rows, T.StructType([T.StructField(c, types[c]) for c in columns]))
    df = df.select(
        *[
            F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    df.write.insertInto(name)


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions of table ``name`` that ``df`` has rows for.

    Columns of ``df`` must follow the table's stored order (partition columns last).
    """
    with _dynamic_partition_overwrite(df.sparkSession):
        df.write.insertInto(name, overwrite=True)
