"""Vendor CSV drops: lay text lines out as files, and parse them by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.schema import TRIP_SCHEMA

# The one timestamp layout the vendor drops declare.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DECIMAL = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"


def write_csv_drops(lines: DataFrame, path: str, part_lines: int = 100_000) -> None:
    """Write ``(file_name, line_no, line)`` rows as text files by file name.

    Each drop becomes a folder ``<path>/file_name=<name>/`` of parts of at most
    ``part_lines`` lines in ``line_no`` order, so a large drop is written and
    read by many tasks.  Every part opens with the drop's first line.  A line
    of spaces is a row whose one field is blank; it gets a trailing comma,
    because readers skip lines that are all space.
    """
    line = F.when(F.col("line").rlike(r"^[\x01-\x20]+$"), F.concat("line", F.lit(","))).otherwise(F.col("line"))
    rows = lines.select(
        "file_name", F.floor((F.col("line_no") - 1) / part_lines).cast("int").alias("part"), "line_no", line.alias("line")
    )
    parts = rows.filter("part > 0").select("file_name", "part").distinct()
    first = rows.filter("line_no = 1").select("file_name", "line_no", "line")
    headers = parts.join(first, "file_name").select(*rows.columns)
    (
        rows.unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line")
        .write.partitionBy("file_name", "part")
        .mode("errorifexists")
        .text(path)
    )


def csv_reader(spark: SparkSession, streaming: bool = False):
    """A CSV reader bound to the declared 18-column schema, by position."""
    return (
        (spark.readStream if streaming else spark.read).schema(_as_written(TRIP_SCHEMA))
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("escape", '"')
    )


def _as_written(schema: T.StructType) -> T.StructType:
    """The schema with doubles still as text."""
    return T.StructType([
        T.StructField(f.name, T.StringType()) if f.dataType == T.DoubleType() else f for f in schema.fields
    ])


def _typed() -> list[Column]:
    """The trip columns; only decimal text and NaN become doubles."""
    return [
        F.when(F.col(f.name).rlike(DECIMAL), F.col(f.name).try_cast("double")).alias(f.name)
        if f.dataType == T.DoubleType() else F.col(f.name)
        for f in TRIP_SCHEMA.fields
    ]


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV drops under the declared schema, binding columns by position.

    The first line of each file is skipped unread; empty lines give no row;
    missing trailing fields and fields that fail to parse are null; fields
    past the 18th are ignored.  Text is kept as written.  A missing path raises
    ``AnalysisException`` at once, before any row is read.
    """
    return csv_reader(spark).csv(path).select(*_typed())


def stream_trips_csv(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """As :func:`read_trips_csv`, for drops that keep arriving under ``path``."""
    reader = csv_reader(spark, streaming=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path).select(*_typed())


def read_trips_csv_by_file(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_trips_csv`, plus the ``file_name`` each row came from.

    The file name is the folder name the drop layout gives each file, read
    as text whatever it looks like.
    """
    schema = T.StructType(_as_written(TRIP_SCHEMA).fields + [T.StructField("file_name", T.StringType())])
    return csv_reader(spark).schema(schema).csv(path).select(*_typed(), "file_name")


def read_drop_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the drops as ``file_name``, ``raw`` and ``parsed``, both with the 18 trip columns.

    ``parsed`` is what :func:`read_trips_csv` gives; ``raw`` holds the fields as text, null
    where empty or missing. Only lines with a field that failed are taken apart again.
    """
    fields = [*_as_written(TRIP_SCHEMA).fields, T.StructField("_line", T.StringType()), T.StructField("file_name", T.StringType())]
    rows = csv_reader(spark).schema(T.StructType(fields)).option("columnNameOfCorruptRecord", "_line").csv(path)
    text = ", ".join(f"{f.name} string" for f in TRIP_SCHEMA.fields)
    again = F.from_csv("_line", text, {"escape": '"'})
    raw = F.struct(*(F.coalesce(again[f.name], F.col(f.name).cast("string")).alias(f.name) for f in TRIP_SCHEMA.fields))
    return rows.select("file_name", raw.alias("raw"), F.struct(*_typed()).alias("parsed"))


def drop_parse_failures(fields: DataFrame, files: DataFrame) -> DataFrame:
    """Filled and failed fields per drop of ``files`` and column, and the failed share.

    ``fields`` are rows of :func:`read_drop_fields`. A field fails if it holds text but its
    parsed value is null. Drops without rows have no filled fields and a null share.
    """
    counts = []
    for f in TRIP_SCHEMA.fields:
        filled = F.coalesce(F.col(f"raw.{f.name}") != "", F.lit(False))
        counts.append(F.struct(
            F.lit(f.name).alias("column_name"), F.count_if(filled).alias("filled_fields"),
            F.count_if(filled & F.col(f"parsed.{f.name}").isNull()).alias("failed_fields"),
        ))
    per_file = fields.groupBy("file_name").agg(F.array(*counts).alias("counts"))
    none = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.lit(0).cast("long").alias("filled_fields"), F.lit(0).cast("long").alias("failed_fields")) for f in TRIP_SCHEMA.fields))
    return (
        files.select("file_name").distinct().join(per_file, "file_name", "left")
        .select("file_name", F.inline(F.coalesce("counts", none)))
        .withColumn("failed_share", F.try_divide("failed_fields", "filled_fields"))
    )
