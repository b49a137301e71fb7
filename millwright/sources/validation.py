"""Validation of raw input schemas before anything is ingested.

Works on schema metadata only; no table data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.sources.tables import RAW_SCHEMAS

REPORT_SCHEMA = "table_name string, column_name string, expected_type string, found_type string, status string"


class SchemaValidationError(ValueError):
    """A raw input does not carry the expected columns and types."""


def schema_report(found: dict[str, StructType]) -> list[tuple]:
    """One row per expected column and per unexpected found column, with a status."""
    rows = []
    for table, expected in RAW_SCHEMAS.items():
        have = {f.name: f.dataType.simpleString() for f in found.get(table, StructType()).fields}
        want = {f.name: f.dataType.simpleString() for f in expected.fields}
        for name, typ in want.items():
            got = have.get(name)
            status = "missing" if got is None else ("ok" if got == typ else "type_mismatch")
            rows.append((table, name, typ, got, status))
        for name, got in have.items():
            if name not in want:
                rows.append((table, name, None, got, "extra"))
    return rows


def validate_schema(spark: SparkSession, found: dict[str, StructType]) -> DataFrame:
    return spark.createDataFrame(schema_report(found), REPORT_SCHEMA)


def require_valid_schema(found: dict[str, StructType]) -> None:
    """Raise SchemaValidationError unless every status is 'ok'."""
    bad = [r for r in schema_report(found) if r[4] != "ok"]
    if bad:
        raise SchemaValidationError(f"raw inputs fail validation: {bad}")
