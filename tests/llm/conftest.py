"""Fixture for the sample corpus with injected edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import INF, NAN

_EDGE_CASE_VALUES = {
    "documents": {
        "text": [*EDGE_CASE_TEXTS, *["One line for many\ncopies"] * 300],
        "source": [None] * 30,
    },
    "embeddings": {
        "embedding": [None, [NAN] * 64, [INF] * 64, [None] * 64, *[[0.25] * 64] * 120]
    },
    "labels": {"quality": [None] * 130, "toxic": [None] * 3},
    "pages": {"url": [None, "", "no-scheme"], "html": [None, ""]},
}


@pytest.fixture(scope="session")
def corpus_dir(data_dir, tmp_path_factory) -> str:
    """Write each corpus table as three files, with edge cases in the first rows of some columns."""
    folder = tmp_path_factory.mktemp("corpus")
    for name, columns in _EDGE_CASE_VALUES.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        table = table.sort_by(table.column_names[0])
        for column, values in columns.items():
            replacement = pa.array(
                values + table[column].to_pylist()[len(values) :], table[column].type
            )
            table = table.set_column(
                table.column_names.index(column), column, replacement
            )
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)
