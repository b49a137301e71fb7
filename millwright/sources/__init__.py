"""Reading and writing tables: raw inputs, CSV exports and layer tables."""

from millwright.sources.tables import (
    ARRIVAL,
    RAW_SCHEMAS,
    RAW_TABLES,
    read_raw,
    with_arrival,
)
from millwright.sources.storage import (
    SchemaMismatchError,
    file_inventory,
    layer_path,
    read_table,
    scratch_dir,
    write_table,
)
from millwright.sources.csv import read_csv, write_csv

__all__ = [
    "ARRIVAL",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SchemaMismatchError",
    "file_inventory",
    "layer_path",
    "read_csv",
    "read_raw",
    "read_table",
    "scratch_dir",
    "with_arrival",
    "write_csv",
    "write_table",
]
