"""Integrity checks on the operational tables, as whole-table jobs.

Parquet tables enforce neither primary keys, references, ``NOT NULL`` nor
widths, so each declared constraint is checked here and its violations are
returned as rows. Every check aggregates before it joins: repeated keys are
found with one grouped count per table, and orphan references are looked up
per distinct value, so a hot value (one client holds a tenth of all
shipments) costs one row in the lookup.
"""

from __future__ import annotations

from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.columns import blank_to_null
from haulage.operators.constraints import by_key, constraint_report, unmatched_references
from haulage.schema import (
    NUMBER_BOUNDS, OPERATIONAL_SCHEMAS, OPERATIONAL_TABLES, PRIMARY_KEYS, REFERENCES, TEXT_BYTES, required_columns,
)
from haulage.session import warehouse_root
from haulage.sources.snapshots import new_run_id
from haulage.sources.tables import read_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def _key_groups(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Key groups that are repeated or hold a null key part, with their row counts."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return (by_key(df.select(*cols), df.count(), cols).groupBy(*cols).agg(F.count("*").alias("row_count"))
            .where((F.col("row_count") > 1) | any_null))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key value that is repeated or null: key parts joined by '|'."""
    frames = []
    for name in OPERATIONAL_TABLES:
        cols = PRIMARY_KEYS[name]
        frames.append(_key_groups(tables[name], cols).select(
            F.lit(name).alias("table_name"), _key_text(cols).alias("key_value"),
            F.col("row_count").cast("bigint")))
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'coalesce({c}, {chr(39)}{chr(39)})' for c in PRIMARY_KEYS[t])}) "
    f"AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t} GROUP BY {', '.join(PRIMARY_KEYS[t])} "
    f"HAVING COUNT(*) > 1 OR {' OR '.join(f'{c} IS NULL' for c in PRIMARY_KEYS[t])}"
    for t in OPERATIONAL_TABLES)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared reference and distinct value that matches no parent row."""
    return unmatched_references(tables, map(astuple, REFERENCES)).where(F.col("orphan_value").isNotNull())


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.child}' AS child_table, '{r.column}' AS child_column, c.{r.column} AS orphan_value, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {r.child} c "
    f"WHERE c.{r.column} IS NOT NULL AND c.{r.column} NOT IN (SELECT {r.parent_column} FROM {r.parent} "
    f"WHERE {r.parent_column} IS NOT NULL) GROUP BY c.{r.column}"
    for r in REFERENCES)


def _stack(table: str, pairs: list[tuple[str, Column]], value_name: str) -> list[Column]:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     v.cast("bigint").alias(value_name)) for c, v in pairs]


def required_column_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls (an empty string counts as null) in every required column, 0 included."""
    frames = []
    for name in OPERATIONAL_TABLES:
        cols = required_columns(name)
        counts = [(c, F.count_if(blank_to_null(c).isNull())) for c in cols]
        row = tables[name].agg(F.array(*_stack(name, counts, "null_rows")).alias("r"))
        frames.append(row.select(F.explode("r").alias("r")).select("r.*"))
    return _union(frames)


def _nullif_sql(c: str, table: str) -> str:
    dtype = OPERATIONAL_SCHEMAS[table][c].dataType.simpleString()
    return f"nullif({c}, '')" if dtype == "string" else c


CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {_nullif_sql(c, t)} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t in OPERATIONAL_TABLES for c in required_columns(t))


def _bounded(table: str) -> list[tuple[str, Column, Column]]:
    """(column, violates, measured size) for each bounded column of a table."""
    out = []
    for c, limit in TEXT_BYTES.get(table, {}).items():
        size = F.octet_length(F.col(c))
        out.append((c, size > limit, size))
    for c, bound in NUMBER_BOUNDS.get(table, {}).items():
        size = F.abs(F.col(c).cast("decimal(38,0)"))
        out.append((c, size >= bound, size))
    return out


def bound_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and bounded column: violating rows and the greatest size seen (0 violations kept)."""
    frames = []
    for name in OPERATIONAL_TABLES:
        specs = _bounded(name)
        cells = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                          F.count_if(bad).cast("bigint").alias("violations"),
                          F.max(size).cast("bigint").alias("max_seen")) for c, bad, size in specs]
        frames.append(tables[name].agg(F.array(*cells).alias("r"))
                      .select(F.explode("r").alias("r")).select("r.*"))
    return _union(frames)


def type_bound_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with at least one value over its declared width or magnitude."""
    return bound_counts(tables).where(F.col("violations") > 0)


def _bounds_sql(only_violations: bool) -> str:
    parts = []
    for t in OPERATIONAL_TABLES:
        for c, limit in TEXT_BYTES.get(t, {}).items():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"CAST(COUNT(*) FILTER (WHERE strlen({c}) > {limit}) AS BIGINT) AS violations, "
                         f"CAST(MAX(strlen({c})) AS BIGINT) AS max_seen FROM {t}")
        for c, bound in NUMBER_BOUNDS.get(t, {}).items():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"CAST(COUNT(*) FILTER (WHERE abs(CAST({c} AS HUGEINT)) >= {bound}) AS BIGINT) AS violations, "
                         f"CAST(MAX(abs(CAST({c} AS HUGEINT))) AS BIGINT) AS max_seen FROM {t}")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM ({body}) WHERE violations > 0" if only_violations else body


CHECK_TYPE_BOUNDS_SQL = _bounds_sql(True)


def _column_checks(table: str, df: DataFrame) -> DataFrame:
    """not_null and bounds violations of one table, from a single aggregation pass."""
    cells = [F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("columns"),
                      F.count_if(blank_to_null(c).isNull()).cast("bigint").alias("violations"))
             for c in required_columns(table)]
    cells += [F.struct(F.lit("bounds").alias("check_name"), F.lit(c).alias("columns"),
                       F.count_if(bad).cast("bigint").alias("violations")) for c, bad, _ in _bounded(table)]
    return (df.agg(F.array(*cells).alias("r")).select(F.explode("r").alias("r"))
            .select("r.check_name", F.lit(table).alias("table_name"), "r.columns", "r.violations"))


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check on every table and column set, with its number of violating rows (0 included).

    check_name is pk, fk, not_null or bounds; columns are joined by ','.
    Repeated rows each count.
    """
    frames = [_column_checks(name, tables[name]) for name in OPERATIONAL_TABLES]
    return _union([constraint_report(tables, PRIMARY_KEYS, map(astuple, REFERENCES), nulls_match=True), *frames])


def _validation_sql() -> str:
    pk = "\nUNION ALL\n".join(
        f"SELECT 'pk' AS check_name, '{t}' AS table_name, '{','.join(PRIMARY_KEYS[t])}' AS columns, "
        f"CAST(coalesce(SUM(n), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM {t} "
        f"GROUP BY {', '.join(PRIMARY_KEYS[t])} HAVING COUNT(*) > 1 OR "
        f"{' OR '.join(f'{c} IS NULL' for c in PRIMARY_KEYS[t])})"
        for t in OPERATIONAL_TABLES)
    fk = "\nUNION ALL\n".join(
        f"SELECT 'fk', '{r.child}', '{r.column}', CAST(COUNT(*) AS BIGINT) FROM {r.child} "
        f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN (SELECT {r.parent_column} FROM {r.parent} "
        f"WHERE {r.parent_column} IS NOT NULL)"
        for r in REFERENCES)
    nn = "\nUNION ALL\n".join(
        f"SELECT 'not_null', '{t}', '{c}', CAST(COUNT(*) FILTER (WHERE {_nullif_sql(c, t)} IS NULL) AS BIGINT) FROM {t}"
        for t in OPERATIONAL_TABLES for c in required_columns(t))
    bounds = f"SELECT 'bounds', table_name, column_name, violations FROM ({_bounds_sql(False)})"
    return "\nUNION ALL\n".join([pk, fk, nn, bounds])


VALIDATE_OPERATIONAL_TABLES_SQL = _validation_sql()


class ValidationFailed(RuntimeError):
    """At least one integrity check found violations; the load must not be published."""


def assert_valid(report: DataFrame) -> None:
    """Raise when any check in a validation report has violations."""
    failing = report.where(F.col("violations") > 0).collect()
    if failing:
        detail = ", ".join(f"{r.check_name} {r.table_name}({r.columns})={r.violations}" for r in failing)
        raise ValidationFailed(f"{len(failing)} failing checks: {detail}")


def run_check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_violations(read_tables(spark, root))


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_orphans(read_tables(spark, root))


def run_check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    return required_column_nulls(read_tables(spark, root))


def run_check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return type_bound_violations(read_tables(spark, root))


def write_validation(spark: SparkSession, report: DataFrame, root: str) -> DataFrame:
    """Store a validation report as a table under ``root`` (one folder per run) and return it."""
    path = f"{root.rstrip('/')}/validation/{new_run_id()}"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_validate_operational_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate the tables under ``root`` and store the counts under the session's warehouse folder."""
    return write_validation(spark, validation_report(read_tables(spark, root)), warehouse_root(spark))
