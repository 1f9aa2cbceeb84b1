"""CSV export that reads back unchanged.

Spark's CSV defaults are tuned for reading messy files, not for round trips:
the writer trims outer spaces and escapes quotes with a backslash, and the
reader turns both an empty field and a quoted empty string into NULL.  The
options below write standard CSV (quotes doubled, outer spaces kept, values
with separators or line breaks quoted, NULL as an empty field and the empty
string as ``""``) and read it back distinguishing NULL from the empty string.

The reader maps a quoted empty field to a marker drawn anew for each read and then
back to the empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, *, delimiter: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV parts, each with a header line."""
    df.write.mode(mode).options(**_COMMON).option("sep", delimiter).option("nullValue", "").option(
        "emptyValue", '""'
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema_ddl: str, *, delimiter: str = ",") -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema."""
    empty_mark = uuid.uuid4().hex
    raw = (
        spark.read.options(**_COMMON)
        .option("sep", delimiter)
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("emptyValue", empty_mark)
        .option("mode", "FAILFAST")
        .schema(schema_ddl)
        .csv(path)
    )
    cols = []
    for f in raw.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.col(f.name) == empty_mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        else:
            c = F.col(f.name)
        cols.append(c)
    return raw.select(*cols)
