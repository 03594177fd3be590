"""Prepare application data for training: sanitize column names, infer roles and clean numeric values."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, count

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import literal, project, quote, records
from riskloom.schema import CATEGORIES, ID, LABEL, NUMERICS

_KINDS_BY_TYPE = (
    (IntegralType, "integer"),
    (FractionalType, "double"),
    (BooleanType, "boolean"),
    ((DateType, TimestampType, TimestampNTZType), "date"),
    (StringType, "string"),
)
_ROLES_BY_KIND = {"integer": "numeric", "double": "numeric", "string": "categorical"}


@dataclass(frozen=True)
class FeatureColumns:
    """Candidate feature columns, grouped by role and in schema order."""

    categories: Sequence[str] = ()
    numerics: Sequence[str] = ()


APPLICATION_FEATURES = FeatureColumns(CATEGORIES, NUMERICS)


def sanitize_names(
    names: Sequence[str], reserved: Iterable[str] = (ID, LABEL)
) -> list[str]:
    """Return case-insensitively unique names of ASCII letters, digits and single inner underscores.

    Reserved columns keep their original name and case. Other name collisions are resolved
    with the first available suffix: ``_1``, ``_2`` and so on.
    """
    used_names = {name.lower() for name in reserved}
    reserved_matches = [_find_name_ignore_case(name, names) for name in reserved]
    reserved_ordinals = {
        names.index(name) for name in reserved_matches if name is not None
    }
    result = []
    for ordinal, name in enumerate(names):
        if ordinal not in reserved_ordinals:
            base_name = "_".join(re.findall("[A-Za-z0-9]+", name)) or "col"
            candidates = chain(
                [base_name], (f"{base_name}_{suffix}" for suffix in count(1))
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        result.append(name)
    return result


def sanitize_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame with sanitized column names, and the old-to-new name mapping."""
    names = sanitize_names(df.columns)
    mapping: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        mapping.setdefault(old, new)
    return df.toDF(*names), mapping


def apply_column_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using an existing mapping. Unmapped columns keep their names."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def get_column_kind(field: StructField) -> str:
    """Classify a field's type as ``integer``, ``double``, ``boolean``, ``date``, ``string`` or ``other``."""
    return next(
        (kind for types, kind in _KINDS_BY_TYPE if isinstance(field.dataType, types)),
        "other",
    )


def get_column_role(field: StructField) -> str:
    """Return a field's feature role: ``numeric``, ``categorical`` or ``ignored``."""
    return _ROLES_BY_KIND.get(get_column_kind(field), "ignored")


def infer_feature_columns(df: DataFrame) -> FeatureColumns:
    """Return all string and numeric columns except the id and the label."""
    fields = [field for field in df.schema if _is_feature_candidate(field)]
    return FeatureColumns(
        categories=[
            field.name for field in fields if get_column_role(field) == "categorical"
        ],
        numerics=[
            field.name for field in fields if get_column_role(field) == "numeric"
        ],
    )


def cast_numeric_strings(df: DataFrame) -> DataFrame:
    """Cast string columns that contain only numeric values to double.

    CSV schema inference types a column as string if it contains ``nan`` or ``inf``, which many tools
    write. An amount would then silently become a categorical feature with thousands of labels.
    """
    string_columns = {
        name: quote(name) for name, dtype in df.dtypes if dtype == "string"
    }
    if not string_columns:
        return df
    checks = (
        f"count({c}) > 0 AND count({c}) = count(try_cast({c} AS double))"
        for c in string_columns.values()
    )
    numeric_columns = compress(string_columns, df.selectExpr(*checks).first())
    return df.withColumns(
        {name: df[string_columns[name]].cast("double") for name in numeric_columns}
    )


def drop_unlabelled(df: DataFrame) -> DataFrame:
    """Drop rows with a null label."""
    return df.filter(f"{LABEL} IS NOT NULL")


def filter_known_outcomes(df: DataFrame) -> DataFrame:
    """Keep rows with a valid training label: repaid (0) or defaulted (1)."""
    return df.filter(f"{LABEL} IN (0, 1)")


def clean_features(
    df: DataFrame, columns: FeatureColumns, passthrough_columns: Sequence[str] = (ID,)
) -> DataFrame:
    """Select ``passthrough_columns``, the label and the features, with numerics as finite doubles or null."""
    cleaned_exprs = {
        LABEL: f"CAST({LABEL} AS double)",
        **{name: quote(name) for name in columns.categories},
        **{name: finite_or_default(quote(name)) for name in columns.numerics},
    }
    return project(df, passthrough_columns, cleaned_exprs, wide=True)


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based ``ordinal`` and non-null count."""
    return _aggregate_per_column(
        df,
        lambda ordinal, field, column: {
            "column_name": literal(field.name),
            "ordinal": literal(ordinal),
            "non_null_count": f"count({column})",
        },
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, counts and checksums, for validating a load."""

    def build_metrics(ordinal: int, field: StructField, column: str) -> dict[str, str]:
        role = get_column_role(field)
        numeric_expr = (
            finite_or_default(column) if role == "numeric" else "CAST(NULL AS double)"
        )
        length_expr = (
            f"length({column})" if role == "categorical" else "CAST(NULL AS int)"
        )
        return {
            "column_name": literal(field.name),
            "ordinal": literal(ordinal),
            "kind": literal(get_column_kind(field)),
            "row_count": "count(*)",
            "non_null_count": f"count({column})",
            "finite_sum": f"sum({numeric_expr})",
            "text_length": f"sum({length_expr})",
        }

    return _aggregate_per_column(df, build_metrics)


def profile_features(df: DataFrame) -> DataFrame:
    """Report each candidate feature's role, completeness in labelled rows, and whether it is kept."""
    is_labelled = f"{LABEL} IS NOT NULL"

    def build_metrics(
        ordinal: int, field: StructField, column: str
    ) -> dict[str, str] | None:
        if not _is_feature_candidate(field):
            return None
        role = get_column_role(field)
        usable_expr = finite_or_default(column) if role == "numeric" else column
        usable_count = f"count({usable_expr}) FILTER (WHERE {is_labelled})"
        return {
            "column_name": literal(field.name),
            "role": literal(role),
            "total_rows": "count(*)",
            "labelled_rows": f"count({LABEL})",
            "non_null_count": f"count({column}) FILTER (WHERE {is_labelled})",
            "usable_count": usable_count,
            "kept": "false" if role == "ignored" else f"{usable_count} > 0",
        }

    return _aggregate_per_column(df, build_metrics)


def _aggregate_per_column(
    df: DataFrame,
    build_metrics: Callable[[int, StructField, str], Mapping[str, str] | None],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per column."""
    names = sanitize_names(df.columns)
    column_metrics = map(build_metrics, count(1), df.schema, map(quote, names))
    return df.toDF(*names).selectExpr(records(filter(None, column_metrics)))


def _is_feature_candidate(field: StructField) -> bool:
    return field.name.lower() not in (ID, LABEL)


def _find_name_ignore_case(target: str, names: Sequence[str]) -> str | None:
    if target in names:
        return target
    return next(
        (name for name in names if name.isascii() and name.lower() == target.lower()),
        None,
    )
