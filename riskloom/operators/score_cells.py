"""Encode and decode scores for a wide-column store: versioned string cells with the id as row key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite, parse_decimal
from riskloom.functions.sql import aggregate, literal, project
from riskloom.functions.times import format_iso_time, parse_iso_time
from riskloom.schema import ID, SCORE

SCORE_CELL = "score:pd_1"
TIME_CELL = "meta:ts"
CELLS = {"score_text": SCORE_CELL, "ts_text": TIME_CELL}

_KEY_AS_ID = "try_cast(row_key AS bigint)"


def encode_score_cells(
    scores: DataFrame, passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Encode scores as ``row_key``, ``score_text`` and ``ts_text``, keeping ``passthrough_cols``.

    Cells cannot be null. By the store's convention a null id is ``None``, a null score ``0.0`` and
    a null timestamp empty, so filter out unscored rows first if they must not appear as low risk.
    """
    score_text = (
        f"CASE WHEN {SCORE} IS NULL THEN '0.0' WHEN {is_finite(SCORE)} THEN CAST({SCORE} AS string) "
        f"WHEN isnan({SCORE}) THEN 'nan' WHEN {SCORE} > 0 THEN 'inf' ELSE '-inf' END"
    )
    cell_exprs = {
        "row_key": f"coalesce(CAST({ID} AS string), 'None')",
        "score_text": score_text,
        "ts_text": f"coalesce({format_iso_time('ts')}, '')",
    }
    return project(scores, passthrough_cols, cell_exprs)


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell per ``row_key``, as ``score_text`` and ``ts_text``."""
    latest_exprs = {
        column: f"max_by(cell_value, written_at) FILTER (WHERE cell_name = {literal(cell_name)})"
        for column, cell_name in CELLS.items()
    }
    return aggregate(cells, ["row_key"], latest_exprs)


def decode_score_cells(cells: DataFrame) -> DataFrame:
    """Return the id, score and ``ts_text`` of each row whose key is an id in canonical form.

    Rows whose latest score cannot be parsed are dropped, with no fallback to older versions.
    """
    score_cells = cells.filter(F.col("cell_name").isin(*CELLS.values()))
    return parse_score_cells(
        get_latest_cells(score_cells.filter(f"CAST({_KEY_AS_ID} AS string) = row_key"))
    )


def parse_score_cells(df: DataFrame) -> DataFrame:
    """Return the id, score and ``ts_text`` of the rows whose ``score_text`` is a finite number."""
    parse_exprs = {
        ID: _KEY_AS_ID,
        SCORE: parse_decimal("score_text"),
        "ts_text": "ts_text",
    }
    return project(df, [], parse_exprs).filter(is_finite(SCORE))


def decode_scores_with_timestamp(cells: DataFrame) -> DataFrame:
    """Decode scores with ``ts`` as a timestamp, which is null if the stored text cannot be parsed."""
    return project(
        decode_score_cells(cells), [ID, SCORE], {"ts": parse_iso_time("ts_text")}
    )


def scan_rows(cells: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in the store's lexicographic byte order: ``10`` precedes ``9``."""
    first_keys = cells.select("row_key").distinct().orderBy("row_key").limit(limit)
    latest_cells = get_latest_cells(
        cells.join(F.broadcast(first_keys), "row_key", "left_semi")
    )
    return latest_cells.selectExpr(
        "row_key", "row_number() OVER (ORDER BY row_key) AS scan_rank", *CELLS
    )
