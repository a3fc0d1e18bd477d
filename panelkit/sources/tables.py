"""Reading and writing tables by path.

The format follows the suffix: ``.csv``/``.txt`` is headered CSV, ``.parquet``
(or a folder of Parquet parts) is Parquet.  A missing optional input gives
``None``; every other failure raises, so a corrupt file is never silently
replaced by something else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_SUFFIXES = (".csv", ".txt")


def _format_for(path: str) -> str | None:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(_CSV_SUFFIXES):
        return "csv"
    if lowered.endswith(".parquet"):
        return "parquet"
    return None


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headered CSV.  Without a schema the types are inferred (one extra pass)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, required: bool = True):
    """Read CSV or Parquet by suffix.

    Returns ``None`` for a missing path when ``required`` is false; raises
    ``FileNotFoundError`` for a missing required path and ``ValueError`` for
    an unsupported suffix.
    """
    fmt = _format_for(path)
    if fmt is None:
        raise ValueError(f"unsupported table format: {path}")
    try:
        df = read_csv(spark, path, schema) if fmt == "csv" else read_parquet(spark, path, schema)
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            if required:
                raise FileNotFoundError(path) from exc
            return None
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV parts."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with Parquet parts."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str) -> str:
    """Write by suffix; an unknown suffix gets ``.csv`` appended.  Returns the path used."""
    fmt = _format_for(path)
    if fmt is None:
        path = path.rstrip("/") + ".csv"
        fmt = "csv"
    if fmt == "csv":
        write_csv(df, path)
    else:
        write_parquet(df, path)
    return path


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of landed tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the landed Parquet table ``name`` from ``folder`` (required)."""
    return read_table(spark, table_path(folder, name), schema=schema, required=True)
