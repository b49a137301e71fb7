"""CSV exchange files with a declared schema.

Exports are written with a header, every value quoted and quotes escaped by
doubling, so commas, quotes, line breaks and surrounding spaces in text
survive the round trip; white space is never trimmed. A missing value is
written as the marker \\N and an empty string as "", so null and empty text
stay apart. Text that looks like the marker gets a further backslash in the
file and loses it on reading. Reading uses the declared schema (no inference
pass) and multi-line records. Such a file is read by one task, so large exports
should come as several files of up to about one gigabyte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text that stands for a missing value in the files.
NULL_MARKER = "\\N"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
}


def _change_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace `pattern` in all text columns."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(c, pattern, replacement) for c in texts})


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace the CSV export at `path` with `df`.

    `compression`, such as gzip, makes large exports several times smaller. It costs no
    parallel reading, as each file is read by one task anyway; `read_csv` needs no option for it.
    """
    (
        _change_text(df, r"\A(\\+N)\z", r"\\$1")
        .write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "true")
        .option("emptyValue", '""')
        .option("compression", compression)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read a headered CSV export; with `schema`, types are not inferred.

    `prepare` is applied to the scan itself, where file metadata can be read.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true").option("emptyValue", "")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    scan = reader.csv(path)
    return _change_text(prepare(scan) if prepare else scan, r"\A\\(\\+N)\z", "$1")
