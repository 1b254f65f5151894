"""Write and read the published report: a dated CSV file with one row per indicator and one column per neighbourhood."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodreach.functions.numbers import format_decimal
from hoodreach.settings import CITY_ID
from hoodreach.sources import files

MISSING = "NA"


def _quote_field(field: Column) -> Column:
    """Quote and escape a CSV field only if it contains a quote, comma or line break."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)


def format_report_lines(report: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Convert a long-format report to CSV ``line_no`` and ``line``, with the city first, then neighbourhoods by id.

    A pivot would need the ids up front and a DataFrame column for each. Instead, cells are grouped by id
    prefix and concatenated in parallel, and the resulting chunks are concatenated in order to form each line.
    """
    labels = F.lit(["variable", *variables])
    cells = report.select(
        "hood_id",
        F.array_position(labels, F.col("variable")).cast("int").alias("line_no"),
        F.coalesce(format_decimal(F.col("value")), F.lit(MISSING)).alias("text"),
    )
    header = cells.filter("line_no = 2").withColumns(
        {"line_no": F.lit(1), "text": _quote_field(F.col("hood_id"))}
    )

    def concat_sorted_by(sort_col: str) -> Column:
        return F.expr(
            f"array_join(sort_array(collect_list(struct({sort_col}, text))).text, ',') AS text"
        )

    return (
        header.unionByName(cells.filter("line_no > 1"))
        .groupBy(
            "line_no",
            F.expr(f"struct(hood_id != '{CITY_ID}', left(hood_id, 3)) AS stretch"),
        )
        .agg(concat_sorted_by("hood_id"))
        .groupBy("line_no")
        .agg(concat_sorted_by("stretch"))
        .select(
            "line_no",
            F.concat_ws(
                ",", _quote_field(F.element_at(labels, F.col("line_no"))), "text"
            ).alias("line"),
        )
    )


def write_report(
    report: DataFrame,
    variables: Sequence[str],
    folder: str,
    run_date: date | None = None,
) -> str:
    """Publish the report for ``run_date`` (default: today) and return the file path.

    The file is published atomically and only overwrites an existing report for the same date.
    """
    spark = report.sparkSession
    path = f"{folder}/access_report_{run_date or date.today():%Y-%m-%d}.csv"
    lines = (
        format_report_lines(report, variables)
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
    )
    with files.staging_folder(spark, folder) as staging:
        lines.write.option("maxRecordsPerFile", 0).text(
            f"{staging}/lines", compression="none", lineSep="\n"
        )
        (part_file,) = (
            name
            for name in files.list_names(spark, f"{staging}/lines")
            if name.startswith("part-")
        )
        files.move_into_place(spark, f"{staging}/lines/{part_file}", path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a published file's lines as ``file_name``, ``line_no`` and ``line``."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _serial",
    )
    line_no = F.row_number().over(
        Window.partitionBy("file_name").orderBy("_split", "_serial")
    )
    return lines.select(
        "file_name", line_no.alias("line_no"), F.col("value").alias("line")
    )
