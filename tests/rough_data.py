"""Generate a copy of the sample tables with synthetic data quality issues for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# The columns of each table that are never null.
_NON_NULL_COLUMNS = {
    "train_applications": ["sk_id_curr"],
    "test_applications": ["sk_id_curr"],
    "bureau_loans": ["sk_id_bureau"],
    "bureau_balances": ["sk_id_bureau"],
    "previous_applications": ["sk_id_prev"],
    "installment_payments": ["sk_id_prev"],
    "pos_cash_balances": ["sk_id_prev"],
    "card_balances": ["sk_id_prev"],
    "application_messages": ["arrived_at", "msg_offset", "msg_partition"],
    "score_log": ["log_seq"],
    "score_cells": None,
    "saved_models": None,
}
_TABLES_ALLOWING_DUPLICATES = {
    "bureau_loans",
    "bureau_balances",
    "installment_payments",
    "pos_cash_balances",
    "card_balances",
}
_EDGE_CASE_NUMBERS = [np.nan, np.inf, -np.inf, 0.0]
_EDGE_CASE_LABELS = [
    "",
    " ",
    "two\nlines",
    'a "quote", a comma',
    "back\\slash",
    "${env:HOME}",
    "it's 😀",
]
_FILES_PER_TABLE = 3


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet")
        for name in _NON_NULL_COLUMNS
    }
    train_ids = tables["train_applications"]["sk_id_curr"]

    for name, table in tables.items():
        if name in _TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        if name == "test_applications":
            overlap_mask = np.arange(len(table)) < 50
            table = _replace_values(
                table, "sk_id_curr", overlap_mask, train_ids[: len(table)]
            )
        elif name != "train_applications" and "sk_id_curr" in table.column_names:
            table = _replace_values(
                table, "sk_id_curr", rng.random(len(table)) < 1 / 3, train_ids[0]
            )
        for field in table.schema if _NON_NULL_COLUMNS[name] else []:
            if field.name not in _NON_NULL_COLUMNS[name]:
                table = _corrupt_column(table, field, rng)

        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), _FILES_PER_TABLE)
        ):
            pq.write_table(
                table.take(row_indices), table_dir / f"part-{file_index}.parquet"
            )


def _corrupt_column(
    table: pa.Table, field: pa.Field, rng: np.random.Generator
) -> pa.Table:
    edge_cases = {pa.float64(): _EDGE_CASE_NUMBERS, pa.string(): _EDGE_CASE_LABELS}.get(
        field.type
    )
    if edge_cases:
        values = pa.array(rng.choice(edge_cases, len(table)).tolist(), field.type)
        table = _replace_values(
            table, field.name, rng.random(len(table)) < 0.02, values
        )
    return _replace_values(
        table, field.name, rng.random(len(table)) < 0.02, pa.scalar(None, field.type)
    )


def _replace_values(
    table: pa.Table, column_name: str, mask: np.ndarray, values
) -> pa.Table:
    column = pc.if_else(mask, values, table[column_name])
    return table.set_column(table.column_names.index(column_name), column_name, column)
