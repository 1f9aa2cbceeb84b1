"""Keyed pseudo-random draws and stable hashes as column expressions.

``F.rand(seed)`` depends on how rows fall into partitions, so a generator built
on it changes when the cluster does.  Here every draw is a hash of the seed, a
label naming the draw and the row's own key, so the same inputs and seed give
the same values at any partitioning, and separate draws are independent.

The hash is the first 13 hex digits (52 bits) of an MD5 digest, read as an
integer and divided by 2^52.  It is built from JVM expressions only, so it
stays inside whole-stage codegen, and any SQL engine with ``md5`` can repeat
the same draws, which lets generated tables be checked value by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DRAW_DIGITS = 13
_DRAW_SCALE = float(1 << (4 * _DRAW_DIGITS))
_HASH_DIGITS = 15
NULL_TOKEN = "\\N"


def _text(key: Column | str) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return F.coalesce(col.cast("string"), F.lit(NULL_TOKEN))


def key_text(*keys: Column | str) -> Column:
    """The keys as one text, ``:``-separated; NULL is written ``\\N``."""
    return F.concat_ws(":", *[_text(k) for k in keys])


def _hex_value(text: Column, digits: int) -> Column:
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("long")


def stable_hash(*keys: Column | str) -> Column:
    """Non-negative 60-bit hash of the keys; equal inputs give equal values on every run."""
    text = _text(keys[0]) if len(keys) == 1 else key_text(*keys)
    return _hex_value(text, _HASH_DIGITS)


def uniform(seed: int, label: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) that depends only on ``seed``, ``label`` and the key columns."""
    text = key_text(F.lit(int(seed)), F.lit(label), *keys)
    return _hex_value(text, _DRAW_DIGITS).cast("double") / F.lit(_DRAW_SCALE)


def uniform_int(low: int | Column, high: int | Column, seed: int, label: str, *keys) -> Column:
    """A uniform integer in ``low..high``, both included."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    span = (hi - lo + 1).cast("double")
    return (lo + F.floor(uniform(seed, label, *keys) * span)).cast("long")


def pick(values: Sequence, seed: int, label: str, *keys) -> Column:
    """One of ``values``, each equally likely."""
    choice = F.floor(uniform(seed, label, *keys) * F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), choice)


def bucket(n: int, *keys: Column | str) -> Column:
    """A stable bucket ``0..n-1`` for the keys."""
    return F.pmod(stable_hash(*keys), F.lit(n))


def fast_uniform(seed: int, label: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) from one ``xxhash64`` of seed, label and keys.

    Much cheaper than :func:`uniform` (no text is built), for hot paths such as
    fan-outs that draw for every generated row; like :func:`uniform` it depends
    only on its inputs, never on the partitioning, but only Spark computes it.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(label), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(_DRAW_SCALE)


def duckdb_uniform(seed: int, label: str, *key_sql: str) -> str:
    """The same draw as :func:`uniform`, written as DuckDB SQL over the given key expressions."""
    parts = [f"'{int(seed)}'", f"'{label}'"] + [f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in key_sql]
    text = "concat_ws(':', " + ", ".join(parts) + ")"
    return f"(CAST(('0x' || substr(md5({text}), 1, {_DRAW_DIGITS})) AS BIGINT) / {_DRAW_SCALE!r})"


def duckdb_stable_hash(key_sql: str) -> str:
    """The same hash as :func:`stable_hash` of one key, written as DuckDB SQL."""
    text = f"coalesce(CAST({key_sql} AS VARCHAR), '\\N')"
    return f"CAST(('0x' || substr(md5({text}), 1, {_HASH_DIGITS})) AS BIGINT)"


def row_text(df, columns=None) -> Column:
    """A canonical text of a row: instants as epoch microseconds, bytes as hex, the rest as text.

    Equal rows give equal texts, and the text does not depend on the session
    time zone, so draws keyed by it are repeatable anywhere.
    """
    from pyspark.sql import types as T

    names = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in names:
        t = types[name]
        c = F.col(name)
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(t, T.BinaryType):
            c = F.hex(c)
        parts.append(c)
    return key_text(*parts)


def duckdb_row_text(columns: Sequence[tuple[str, str]]) -> str:
    """The text of :func:`row_text` in DuckDB SQL, for ``(column, kind)`` pairs.

    ``kind`` is ``ts`` for instants, ``bin`` for bytes and ``val`` otherwise.
    """
    parts = []
    for name, kind in columns:
        if kind == "ts":
            expr = f"epoch_us({name})"
        elif kind == "bin":
            expr = f"hex({name})"
        else:
            expr = name
        parts.append(f"coalesce(CAST({expr} AS VARCHAR), '\\N')")
    return "concat_ws(':', " + ", ".join(parts) + ")"
