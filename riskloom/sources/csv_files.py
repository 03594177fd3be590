"""Read and write application CSV files with a header, RFC 4180 quote escaping and no trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder. All values round-trip except empty strings, which read as null."""
    df.write.options(**_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files. If no schema is given, it is inferred in an extra pass over all rows.

    ``multiline`` allows line breaks inside values but makes files non-splittable, so each is read
    by one task. This works well for many part files, but not for a single large file.
    """
    reader = spark.read.options(**_DIALECT, multiLine=multiline)
    return reader.csv(path, schema=schema, inferSchema=schema is None)
