"""Fetched JSON documents: reading, unnesting the root array and describing the schema.

A fetched dump is often one JSON object whose single field holds an array of
app records (``{"games": [...]}``).  Spark's JSON reader takes such a file in one
task, since it cannot split a JSON value.  If the text that opens a record is known,
the file is read as text cut at these places instead, by as many tasks as its size asks for.
JSON Lines (one record per line) splits by itself and is the better format for
large dumps.  A declared schema saves Spark's inference pass and keeps every
missing field as NULL instead of failing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BROKEN = "__broken"


def read_json_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    root_field: str | None = None,
    record_schema: str | None = None,
    record_start: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """App records from JSON files.

    With ``root_field`` the files are whole documents whose ``root_field`` holds
    the record array; without it, they are JSON Lines with one record per line.
    ``record_schema`` is a DDL string for one record; when absent it is inferred.

    ``record_start`` is the exact text every record of a document starts with, such as
    ``{"appid"``; large documents are then read by several tasks.  It needs a schema, and must not
    open any inner object.  Text values can hold it, as their quotes are escaped.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if root_field is not None and record_start is not None:
        if record_schema is None:
            raise ValueError("record_start needs a record_schema")
        pieces = spark.read.option("lineSep", record_start).text(paths)
        head = rf'^\s*\{{\s*"{re.escape(root_field)}"\s*:\s*\[\s*$'
        # The parser stops at a record's end, so the comma or bracket behind it does no harm.
        record = F.from_json(F.concat(F.lit(record_start), "value"), record_schema)
        return pieces.where(~F.col("value").rlike(head)).select(record.alias("record")).select("record.*")
    if root_field is None:
        reader = spark.read
        if record_schema:
            reader = reader.schema(record_schema)
        return reader.json(paths)
    reader = spark.read.option("multiLine", True)
    if record_schema:
        reader = reader.schema(f"`{root_field}` array<struct<{_struct_body(spark, record_schema)}>>")
    documents = reader.json(paths)
    records = documents.select(F.explode(F.col(root_field)).alias("__record")).select("__record.*")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(n)


def records_in_texts(files: DataFrame, root_field: str, record_schema: str, *, id_col: str, format_col: str, text_col: str) -> DataFrame:
    """Records of JSON files that a table holds as text: ``id_col``, ``record`` and ``broken``.

    A file of format ``document`` is one object whose ``root_field`` lists the records; any other has
    one record per line.  ``broken`` is the text of a document or line that cannot be
    read in full, and then ``record`` is NULL; other lines of its file still count.

    A document is only cut into the texts of its records where it lies.  These are dealt
    out evenly before they are parsed, so a very large file keeps many tasks busy.
    """
    corrupt = {"columnNameOfCorruptRecord": _BROKEN}
    is_document = F.coalesce(F.col(format_col) == "document", F.lit(False))
    root = F.from_json(text_col, f"`{root_field}` array<string>, {_BROKEN} string", corrupt)[root_field]
    cut = files.where(is_document).select(id_col, text_col, root.alias("texts"))
    whole = cut.where("texts IS NULL").select(id_col, F.lit(None).cast("string").alias("text"), F.col(text_col).alias("broken"))
    texts = cut.select(id_col, F.explode("texts").alias("text")).union(
        files.where(~is_document).select(id_col, F.explode(F.split(text_col, "\n")).alias("text")).where(F.col("text").rlike(r"\S"))
    )
    parsed = texts.hint("rebalance").select(id_col, "text", F.from_json("text", f"{record_schema}, {_BROKEN} string", corrupt).alias("record"))
    bad = F.col("text").isNull() | F.col(f"record.{_BROKEN}").isNotNull()
    fields = [f for f in parsed.schema["record"].dataType.fieldNames() if f != _BROKEN]
    record = F.when(~bad, F.struct(*[F.col("record")[f].alias(f) for f in fields]))
    read = parsed.select(id_col, record.alias("record"), F.when(bad, F.coalesce("text", F.lit("null"))).alias("broken"))
    return read.unionByName(whole.drop("text"), allowMissingColumns=True)


def _struct_body(spark: SparkSession, ddl: str) -> str:
    schema = spark.createDataFrame([], ddl).schema
    return ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in schema.fields)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per top-level field: ``col_name`` and its type in Spark SQL notation.

    Only the schema is read (Parquet footers, or one inference pass for JSON);
    no record content is returned.
    """
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string")
