"""Reading delivered CSV files from storage and exporting tables as CSV.

``lines_of_files`` turns files into the per-line table the delivery jobs
work on (file name, 1-based line number, bytes with terminator), so file
profiles, encoding audits, the loader and its quarantine run the same way on
files as on stored lines. Large files are read by several tasks, each from its
own block; lines are numbered by adding up the lines of the blocks before.

``read_results_csv`` and ``read_regions_csv`` are the direct CSV readers for
trusted files: a fixed all-text schema read by position, then typed with
``try_cast``. Spark's CSV reader cannot tell quoted ``"NA"`` from ``NA``, so
the per-line loader is the one to use when those must differ.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalytics.schema import LOOKUP_SCHEMA, RESULT_COLUMNS, RESULT_SCHEMA
from medalytics.session import stored
from medalytics.sources.sinks import CSV_READ, CSV_WRITE


def lines_of_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, raw) for every physical line of the files.

    Lines end at a line feed and keep their terminator (``\\n`` or ``\\r\\n``); an
    unterminated last line is kept; an empty file gives no row. The lines are
    written once, with the block they were read from, and numbered from there.
    """
    lines = stored(spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("_size"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").cast("binary").alias("_line")), "lines")
    blocks = lines.groupBy("_path", "_size", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("_line") + 1).alias("_bytes"))
    file = Window.partitionBy("_path")
    before = F.sum("_n").over(file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    # If the lines with a terminator each are longer than the file, the last one has none.
    open_end = F.when(F.sum("_bytes").over(file) > F.col("_size"), F.sum("_n").over(file))
    blocks = stored(blocks.select("_path", "_block", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"),
                                  open_end.alias("_open")), "blocks")
    line_no = F.col("_row") + F.col("_shift")
    return lines.join(blocks, ["_path", "_block"]).select(
        "file_name", line_no.alias("line_no"),
        F.when(line_no.eqNullSafe(F.col("_open")), F.col("_line"))
        .otherwise(F.concat(F.col("_line"), F.lit(b"\n"))).alias("raw"))


def file_names(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name) of every file, also of empty ones, which a scan would skip."""
    listed = spark.read.format("binaryFile").load(paths).inputFiles()
    return spark.createDataFrame([(unquote(path).rsplit("/", 1)[-1],) for path in listed], "file_name string")


def read_results_csv(spark: SparkSession, paths: str | list[str], null: str = "NA") -> DataFrame:
    """Typed result rows from CSV files with a header, read by position.

    Values that do not parse become null in their column; ``_bad_fields``
    is true on rows whose field count was not 15.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in RESULT_COLUMNS]
                               + [T.StructField("_corrupt", T.StringType())])
    raw = (spark.read.schema(text_schema)
           .options(header="true", escape='"', quote='"', nullValue=null,
                    mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt",
                    enforceSchema="true")
           .csv(paths))
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA.fields]
    return raw.select(*typed, F.col("_corrupt").isNotNull().alias("_bad_fields"))


def read_regions_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The committee lookup from CSV: ``NA`` stays text, an empty field is null."""
    return (spark.read.schema(LOOKUP_SCHEMA)
            .options(header="true", escape='"', quote='"', nullValue="\u0000", emptyValue="")
            .csv(paths))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as headerless CSV part files; text is kept as it is."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``export_csv``."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)
