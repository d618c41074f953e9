"""Write CSV files to the landing directory and read them with a declared schema."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from varve.functions.columns import Schema, as_column, sum_or_zero
from varve.functions.csv_text import BYTE_ORDER_MARK, csv_fields, csv_records
from varve.functions.parsing import parse_field
from varve.functions.text import empty_as_null
from varve.runtime.paths import SharedPath, require_atomic_renames
from varve.runtime.session import file_stream

FILES_PER_BATCH = 10
RECORDS_PER_FILE = 100_000

# Spark's CSV reader fails on very wide records and rewrites line breaks inside quotes. Each file has to be read by a
# single task anyway, so read it as text and parse it with the same rules as the archive.
_READ_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def stream_landing_files(
    landing_dir: SharedPath, schema: Schema, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``.csv`` files recursively from the landing directory, creating it if needed.

    Each file's first non-empty record is its header. Fields map to columns by position. Empty, missing and
    unparsable fields become null, and extra fields are ignored. Files are read regardless of age.
    """
    reader = file_stream(landing_dir.spark).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _parse_records(
        reader.text(str(landing_dir.ensure_folder()), **_READ_OPTIONS), schema
    )


def read_landing_files(landing_dir: SharedPath, schema: Schema) -> DataFrame:
    """Read the same data as :func:`stream_landing_files` in batch mode."""
    return _parse_records(
        landing_dir.spark.read.text(str(landing_dir), **_READ_OPTIONS), schema
    )


def write_landing_files(df: DataFrame, landing_dir: SharedPath, run_name: str) -> bool:
    """Atomically write CSV files to the ``run_name`` subdirectory. Return False if it already exists.

    Each file starts with a byte-order mark (BOM) and a header, and is small enough to open in a spreadsheet.
    Booleans are written as ``True`` and ``False``.
    """
    if (landing_dir / run_name).exists():
        return False
    boolean_cols = {
        name: format_boolean(as_column(name))
        for name, data_type in df.dtypes
        if data_type == "boolean"
    }
    first_col, *other_cols = df.columns
    # Prefix the first column name with the BOM so that the writer emits it at the start of every file.
    output_df = df.withColumns(boolean_cols).toDF(
        BYTE_ORDER_MARK + first_col, *other_cols
    )
    staging_dir = (landing_dir / "_staging").new_folder("attempt")
    try:
        output_df.write.mode("append").options(
            **_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
        ).csv(str(staging_dir))
        staging_dir.publish_as(landing_dir / run_name)
    finally:
        staging_dir.discard()
    return True


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, as used in landing files."""
    return when(flag, "True").when(~flag, "False")


def restore_landing_files(archive_df: DataFrame, landing_dir: SharedPath) -> int:
    """Restore archived files to the landing directory from the executors, and return the file count.

    Each file is written to a hidden temporary path and then renamed, so streams never read partial files and task
    retries do not create duplicates.
    """
    require_atomic_renames(landing_dir)
    landing_uri = landing_dir.ensure_folder().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(landing_uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                parent_dir = posixpath.dirname(f"{root}/{path}")
                filesystem.create_dir(parent_dir)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{path}")
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = archive_df.select(_landing_path().alias("path"), "content").mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(sum_or_zero("files")).first()[0]


def _landing_path() -> Column:
    """Sanitize ``file_path`` against path traversal and names Spark ignores, and make it unique with ``drop_id``."""
    sanitized_path = regexp_replace("file_path", r"[^A-Za-z0-9._/-]", "-")
    truncated_path = regexp_replace(sanitized_path, r"(?<![^/])[^/]+([^/]{200})", "$1")
    visible_path = regexp_replace(truncated_path, r"(?<![^/])[._]", "-$0")
    return regexp_replace(
        visible_path, r"\A(.*/)?", concat(lit("$1drop"), col("drop_id"), lit("-"))
    )


def _parse_records(files_df: DataFrame, schema: Schema) -> DataFrame:
    records_df = files_df.select(
        posexplode(csv_records("value")).alias("number", "record")
    ).where(col("number") > 0)
    raw_cols = [get("fields", index).alias(name) for index, name in enumerate(schema)]
    typed_cols = [
        parse_field(empty_as_null(as_column(name)), data_type).alias(name)
        for name, data_type in schema.items()
    ]
    # Wrap the split in explode() so that it is evaluated only once, regardless of downstream filters.
    return (
        records_df.select(explode(array(csv_fields("record"))).alias("fields"))
        .select(*raw_cols)
        .select(*typed_cols)
    )
