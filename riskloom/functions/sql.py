"""Helpers for building literals and projections as SQL strings.

Tables here have up to 170 columns. A ``Column`` tree costs several JVM calls per node, which
adds up to seconds per table, whereas a SQL string is sent to the JVM in a single call.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import Schema

_PLAIN_TEXT_PATTERN = re.compile(r"[\w ,.;:/+-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | bool | None) -> str:
    """Convert a Python value to an exact SQL literal.

    Strings with special characters are hex-encoded, so that labels from the data cannot be
    interpreted as escape sequences, quotes or variable substitutions.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT_PATTERN.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS string)"
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS double)"
        )
    return str(value)


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str] | Iterable[str]) -> str:
    """Build a struct from named expressions or column names."""
    field_exprs = (
        _alias_expressions(fields)
        if isinstance(fields, Mapping)
        else map(quote, fields)
    )
    return f"struct({', '.join(field_exprs)})"


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that explodes one row into several, each defined by named expressions."""
    return f"inline({array(map(struct, rows))})"


def index_of(values: Sequence[str | float], value: str) -> str:
    """Return the zero-based index of ``value`` in ``values``, or ``len(values)`` if null or not found."""
    if not values:
        return "0"
    one_based_index = (
        f"coalesce(array_position({array(map(literal, values))}, {value}), 0)"
    )
    return f"CAST(pmod({one_based_index} - 1, {len(values) + 1}) AS int)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in schema.items())


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression to exclude its projection from whole-stage codegen, without changing its value.

    Whole-stage codegen puts the entire projection into one Java method. Above 8,000 bytes (about 40
    cleaned columns), the JVM does not JIT-compile the method and it runs five times slower. A
    higher-order function makes Spark generate many small methods instead, regardless of session config.
    """
    return f"IF(exists(array(true), always -> always), {expression}, NULL)"


def project(
    df: DataFrame,
    passthrough_columns: Iterable[str],
    named_exprs: Mapping[str, str] | None = None,
    wide: bool = False,
) -> DataFrame:
    """Select ``passthrough_columns``, then ``named_exprs``; ``wide`` applies :func:`without_whole_stage_codegen`."""
    return df.selectExpr(
        *map(quote, passthrough_columns), *_alias_expressions(named_exprs or {}, wide)
    )


def extend(
    df: DataFrame, named_exprs: Mapping[str, str], wide: bool = False
) -> DataFrame:
    """Append ``named_exprs`` as new columns; ``wide`` applies :func:`without_whole_stage_codegen`."""
    return df.selectExpr("*", *_alias_expressions(named_exprs, wide))


def aggregate(
    df: DataFrame, keys: Sequence[str], named_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(named_exprs)))


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them to their declared types."""
    casts = {
        name: f"CAST({quote(name)} AS {data_type})"
        for name, data_type in schema.items()
    }
    return project(df, [], casts)


def create_literal_table(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows (e.g. one per model) without using a Python worker."""
    literal_rows = [dict(zip(schema, map(literal, row), strict=True)) for row in rows]
    placeholder_rows = [dict.fromkeys(schema, "NULL")]
    df = conform_to_schema(
        spark.sql(f"SELECT {records(literal_rows or placeholder_rows)}"), schema
    )
    return df if literal_rows else df.limit(0)


def _alias_expressions(named_exprs: Mapping[str, str], wide: bool = False) -> list[str]:
    expressions = list(named_exprs.values())
    if wide and expressions:
        expressions[0] = without_whole_stage_codegen(expressions[0])
    return [
        f"{expression} AS {quote(name)}"
        for name, expression in zip(named_exprs, expressions)
    ]
