"""CSV extracts of warehouse tables, in a lossless dialect.

The dialect is RFC 4180 in UTF-8 with a header and LF line endings. Null is an empty field and the
empty string is `""`, so no string is reserved as a null sentinel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from tablevec.sources.schemas import SCHEMAS
from tablevec.sources.warehouse import STRICT_READ_OPTIONS

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # An explicit line separator prevents carriage returns inside values from being rewritten.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Values may contain line breaks, so files are not splittable and file size determines task size.
_ROWS_PER_FILE = 1_000_000


def write_extract(
    df: DataFrame, folder: str, rows_per_file: int = _ROWS_PER_FILE
) -> None:
    """Export a table to a new folder of CSV files."""
    df.write.options(maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS).csv(folder)


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's extract using its declared schema. A mismatched header fails the read.

    Malformed lines are kept with a `reason`, and with their file name and raw text in `detail`.
    """
    # Spark reads an empty field as `nullValue`, then treats any matching string as null. A sentinel
    # that cannot occur in the data keeps `""` distinct from null.
    reader = spark.read.schema(f"{SCHEMAS[table]}, bad_line string").options(
        nullValue=uuid.uuid4().hex,
        multiLine="true",
        enforceSchema="false",
        columnNameOfCorruptRecord="bad_line",
        **_CSV_OPTIONS,
        **STRICT_READ_OPTIONS,
    )
    is_corrupt = col("bad_line").isNotNull()
    error_detail = struct(
        col("_metadata.file_name").alias("file"), col("bad_line").alias("line")
    )
    return (
        reader.csv(folder)
        .withColumns(
            {
                "stage": when(is_corrupt, "parse"),
                "reason": when(is_corrupt, "unparsable"),
                "detail": when(is_corrupt, to_json(error_detail)),
            }
        )
        .drop("bad_line")
    )
