"""Table readers with fixed schemas.

Every reader projects to a declared schema; nothing is inferred from the
data. Parquet footers and CSV headers are only consulted for the column
names present, so a file that lacks a required column fails up front with
the full list of what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schemas import (
    DECISION_SCHEMA,
    LANDED_TXN_SCHEMA,
    MERCHANT_SCHEMA,
    REQUEST_SCHEMA,
    REQUIRED_TXN_COLUMNS,
)
from riskloom.session import table_path


class MissingColumnsError(ValueError):
    """A table lacks columns the job needs."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__(f"Missing columns: {', '.join(self.missing)}")


def check_required_columns(columns, required=REQUIRED_TXN_COLUMNS) -> None:
    """Raise MissingColumnsError naming every required column not present."""
    missing = set(required) - set(columns)
    if missing:
        raise MissingColumnsError(missing)


def _present_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    if fmt == "csv":
        # Header only: every column is read as text, no type inference.
        return spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    return _load(spark, path, fmt).columns


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """All columns that any file of the table has: older files may lack the optional ones."""
    return spark.read.format(fmt).option("mergeSchema", True).load(path)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to the schema; absent optional columns become typed nulls."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               required=()) -> DataFrame:
    """Read a table, check its required columns and conform it to ``schema``."""
    present = _present_columns(spark, path, fmt)
    check_required_columns(present, required)
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in present])
        # Text is kept exactly as landed: no trimming of surrounding spaces.
        raw = (spark.read.option("header", True)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .schema(text_schema).csv(path))
    else:
        raw = _load(spark, path, fmt)
    return _conform(raw, schema)


def read_landed_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed card transactions with the fixed landing schema.

    The eight transaction columns are required; ``is_fraud`` and
    ``ingested_at`` are optional and read as null when absent.
    """
    return read_table(spark, path, LANDED_TXN_SCHEMA, fmt, REQUIRED_TXN_COLUMNS)


def read_merchants(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The merchant directory."""
    return read_table(spark, path, MERCHANT_SCHEMA, fmt, ("merchant_id",))


def read_decisions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Decision log of a scoring engine."""
    return read_table(spark, path, DECISION_SCHEMA, fmt,
                      ("transaction_id", "risk_score", "decision", "timestamp"))


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scoring requests with their raw JSON bodies."""
    return read_table(spark, path, REQUEST_SCHEMA, fmt, ("arrival_id", "body"))


def data_tables(spark: SparkSession, base: str) -> dict:
    """Lazily bound readers for the four tables below a data folder."""
    return {
        "card_txns": lambda: read_landed_transactions(spark, table_path(base, "card_txns")),
        "card_merchants": lambda: read_merchants(spark, table_path(base, "card_merchants")),
        "risk_requests": lambda: read_requests(spark, table_path(base, "risk_requests")),
        "risk_decisions": lambda: read_decisions(spark, table_path(base, "risk_decisions")),
    }
