"""Input table schemas, and batch and streaming readers that validate against them.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoodreach.functions.shapes import SHAPE_TYPE
from hoodreach.sources import files

SCHEMAS = {
    "hoods": {
        "hood_id": "string",
        "hood_name": "string",
        "city": "string",
        "shape": SHAPE_TYPE,
    },
    "hood_pop": {"hood_id": "string", "hood_name": "string", "total_pop": "bigint"},
    "census_blocks": {"dbuid": "string", "shape": SHAPE_TYPE},
    "block_pop": {"dbuid": "string", "pop": "bigint"},
    "area_links": {"dauid": "string", "hood_id": "string"},
    "facilities": {
        "mh_id": "bigint",
        "facility_name": "string",
        "facility_type": "string",
        "address": "string",
        "blurb": "string",
        "lat": "double",
        "lon": "double",
    },
    "facility_types": {"facility_type": "string", "category": "string"},
    "workbooks": {
        "workbook_id": "bigint",
        "agency": "string",
        "file_name": "string",
        "sent_at": "timestamp",
        "xlsx": "binary",
    },
    "gazetteer": {
        "address_id": "bigint",
        "address": "string",
        "lat": "double",
        "lon": "double",
    },
    "walk_nodes": {"node_id": "bigint", "x": "double", "y": "double"},
    "walk_edges": {
        "src": "bigint",
        "dst": "bigint",
        "length_m": "bigint",
        "time_s": "bigint",
        "walkable": "boolean",
    },
    "router_results": {
        "dbuid": "string",
        "mh_id": "bigint",
        "distance_m": "bigint",
        "time_s": "bigint",
        "routed_at": "timestamp",
    },
}

# Typical Parquet row group size. A row group cannot be split across read tasks.
_ROW_GROUP_BYTES = 128 * 2**20


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def declared_schema(name: str) -> str:
    """Return a table's required columns as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def check_schema(
    actual_schema: StructType, required_types: dict[str, str], name: str
) -> None:
    """Validate a schema, raising a single ``SchemaError`` that lists all missing columns and type mismatches."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        (
            f"column {column} is {actual_types[column]}, not {expected_type}"
            if column in actual_types
            else f"column {column} is missing"
        )
        for column, expected_type in required_types.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema. Extra columns pass through.

    The declared schema is not passed to the reader, because the Parquet reader would then
    silently fill missing columns with nulls.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df.schema, SCHEMAS[name], name)
    return df


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path`` if it has too few row groups to use all cores.

    Intended for tables whose rows are expensive to process, such as shapes and workbooks, and whose
    first column is a key. Large tables already have enough input splits and are not shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = list(islice(files.iter_data_file_sizes(spark, path), parallelism))
    if (
        len(file_sizes) == parallelism
        or sum(file_sizes) >= parallelism * _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(parallelism, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's existing and newly arriving files using the declared schema.

    Any existing files are validated against the schema first.
    """
    path = table_path(data_dir, name)
    if any(files.iter_data_file_sizes(spark, path)):
        read_table(spark, data_dir, name)
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match the single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(declared_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
