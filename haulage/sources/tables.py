"""Typed reads of the operational tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads use the
declared schema from ``haulage.schema``; a dataset whose columns or types
differ fails the read instead of being silently coerced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulage.schema import HISTORY_SCHEMAS, OPERATIONAL_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every declared column with its declared type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        f"{stored[f.name].simpleString() if f.name in stored else 'nothing'}"
        for f in declared.fields if stored.get(f.name) != f.dataType
    ]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one operational or history table with its declared schema, columns in declared order."""
    declared = (OPERATIONAL_SCHEMAS | HISTORY_SCHEMAS)[name]
    df = spark.read.parquet(table_path(root, name))
    if check:
        check_columns(df, declared, name)
    return df.select(*declared.fieldNames())


def read_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables; the eleven operational ones when ``names`` is None."""
    names = list(names) if names is not None else list(OPERATIONAL_SCHEMAS)
    return {name: read_table(spark, root, name) for name in names}
