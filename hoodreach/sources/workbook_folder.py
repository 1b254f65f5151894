"""Read a directory of XLSX files as the workbooks table.

Each file's path encodes its agency, sent time and workbook id, so the directory can be copied, moved
or restored without changing which workbook is an agency's latest:

    agency=North%20End%20Clinic/20240501T101500Z_17.xlsx

The id may be followed by a suffix that starts with an underscore. If a file name does not match this
pattern, the sent time falls back to the modification time and the id to a hash of the relative path.
Without an ``agency=`` directory, the agency falls back to the name of the parent directory.
"""

import re
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.sources import files

_FILE_NAME_PATTERN = r"^(\d{8}T\d{6}(?:\.\d{1,6})?Z)_(-?\d+)[_.]"
_SCHEME_PATTERN = "^[^/]*/+"

# File systems limit name length, so longer agency names are split across nested directories.
_MAX_FOLDER_NAME_LENGTH = 200


def delivery_path(workbook_id: int, agency: str, sent_at: datetime) -> str:
    """Build the relative path for a workbook. Ids must be unique, and naive datetimes are treated as UTC."""
    encoded = quote(agency, safe="")
    folders = (
        f"agency={encoded[start : start + _MAX_FOLDER_NAME_LENGTH]}/"
        for start in range(0, len(encoded) or 1, _MAX_FOLDER_NAME_LENGTH)
    )
    sent_at_utc = sent_at.astimezone(UTC) if sent_at.tzinfo else sent_at
    return f"{''.join(folders)}{sent_at_utc.year:04d}{sent_at_utc:%m%dT%H%M%S.%f}Z_{workbook_id}.xlsx"


def _parse_agency(path: Column) -> Column:
    parts = F.regexp_extract_all(path, F.lit("(?<=/)agency=([^/]*)/"))
    encoded = F.array_join(parts, "")
    explicit_agency = F.when(
        F.size(parts) > 0, F.coalesce(F.try_url_decode(encoded), encoded)
    )
    return explicit_agency.otherwise(F.split_part(path, F.lit("/"), F.lit(-2)))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``workbook_id``, ``agency``, ``file_name``, ``sent_at`` and ``xlsx`` for each XLSX file under ``folder``.

    Spark's reader skips zero-byte files. They are added back with a null ``xlsx`` so that they get reported.
    """
    files_df = files.read_binary_files(
        spark, [str(folder)], pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    path = F.regexp_replace("path", _SCHEME_PATTERN, "/").alias("path")
    non_empty_files_df = files_df.select(path, "modificationTime", "content")
    empty_files_df = (
        files.list_input_files(files_df)
        .select(path)
        .join(non_empty_files_df, "path", "anti")
    )

    file_name = F.substring_index("path", "/", -1)
    relative_path = F.replace(
        "path",
        F.lit(re.sub(_SCHEME_PATTERN, "/", files.qualify_path(spark, str(folder)))),
    )
    parsed_id = F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2).try_cast("bigint")
    parsed_sent_at = F.try_to_timestamp(
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1),
        F.lit("yyyyMMdd'T'HHmmss[.SSSSSS]X"),
    )
    return non_empty_files_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).select(
        F.coalesce(parsed_id, F.shiftrightunsigned(F.xxhash64(relative_path), 1)).alias(
            "workbook_id"
        ),
        _parse_agency(F.col("path")).alias("agency"),
        file_name.alias("file_name"),
        F.coalesce(parsed_sent_at, "modificationTime").alias("sent_at"),
        F.col("content").alias("xlsx"),
    )
