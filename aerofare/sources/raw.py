"""Raw export lines: landing, previewing, decoding and registering bronze.

The exports are comma-delimited text with one header line per file and no
quoting or escaping. Each line is read as one string and split on every comma,
so quotes are ordinary characters, an empty field stays distinguishable from
the NULL marker, and a malformed field can only turn into NULL.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from aerofare import schemas
from aerofare.functions.decode import decode_field, decode_sql, strip_cr
from aerofare.sources.tables import is_complete, path_exists

FIELD_SEP = ","

# Lines end here only, so a carriage return inside a line doesn't split it.
LINE_SEP = "\n"


def decode_text(df: DataFrame, text_col: str, keep=()) -> DataFrame:
    """The 27 bronze columns decoded by position from a clean line column.

    Short lines pad with NULL, extra fields are ignored. The line is split
    once, in its own projection, and every column is decoded from that
    array; Catalyst keeps the split as one computed column instead of
    repeating it inside each field's expression.
    """
    fields = df.select(*keep, F.split(F.col(text_col), FIELD_SEP, -1).alias("_fields"))
    raw_cols = fields.select(
        *keep,
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(schemas.BRONZE_NAMES)],
    )
    return raw_cols.select(
        *keep,
        *[decode_field(name, type_name).alias(name) for name, type_name in schemas.BRONZE_COLUMNS],
    )


def decode_lines(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """Decode header-free raw lines into bronze rows.

    A trailing carriage return is dropped and lines left empty are skipped;
    every other line gives exactly one row. Columns in ``keep`` are carried
    in front of the bronze columns.
    """
    clean = strip_cr(F.col(line_col))
    kept = lines.select(*keep, clean.alias("_line")).where(F.col("_line") != "")
    return decode_text(kept, "_line", keep)


def is_data_line() -> Column:
    """True for an export line that becomes a bronze row.

    Line 1 of each file is its header; a line empty once its trailing
    carriage return is removed is blank. Every other line is data.
    """
    return (F.col("line_number") != 1) & (strip_cr(F.col("line")) != "")


def decode_export_lines(lines: DataFrame, keep=()) -> DataFrame:
    """Bronze rows from an export-lines table (source_file, line_number, line).

    Line 1 of each file is its header and is dropped; a header repeated
    later in a file is decoded as data, like any other line.
    """
    return decode_lines(lines.where(F.col("line_number") != 1), "line", keep)


def read_landed_text(spark: SparkSession, target: str) -> DataFrame:
    """Landed lines as (value, source_file); one folder per source file."""
    return (
        spark.read.schema("value string, source_file string")
        .option("basePath", target)
        .text(target, lineSep=LINE_SEP)
    )


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """Bronze rows decoded from a landed folder (headers and line endings were removed at landing)."""
    return decode_text(read_landed_text(spark, target).where("value <> ''"), "value")


def file_table(format: str, path: str) -> str:
    """How a SQL statement names the files of a folder as a table."""
    return f"{format}.`{path.replace('`', '``')}`"


def landed_sql(target: str) -> str:
    """A SQL query that gives the same rows as ``read_landed``, for views that outlive the session."""
    fields = ", ".join(f"get(fields, {i}) AS {name}" for i, name in enumerate(schemas.BRONZE_NAMES))
    decoded = ", ".join(f"{decode_sql(name, kind)} AS {name}" for name, kind in schemas.BRONZE_COLUMNS)
    return (f"SELECT {decoded} FROM (SELECT {fields} FROM (SELECT split(value, '{FIELD_SEP}', -1) AS fields"
            f" FROM {file_table('text', target)} WITH ('lineSep' = '\\n') WHERE value <> ''))")


def land_raw_exports(
    spark: SparkSession, source: str, target: str, force: bool = False
) -> DataFrame:
    """Land raw export lines once into ``target`` and report what was landed.

    ``source`` is a Parquet table of export lines (source_file, line_number,
    line). Fails before writing anything if the source is missing. If the
    target already holds a complete landing, nothing is copied, even when the
    source changed since. Otherwise every line but the header is written, in
    file and line order, as text under ``target/source_file=<name>/``; a
    trailing carriage return is dropped and duplicated lines stay duplicated.

    With ``force`` the landing is redone even over a complete target.

    Returns one row per source file: source_file, data_lines (its lines after
    the header) and copied.
    """
    if not path_exists(spark, source):
        raise FileNotFoundError(f"raw source not found: {source}")
    lines = spark.read.parquet(source)
    counts = lines.groupBy("source_file").agg(
        F.count(F.when(F.col("line_number") > 1, F.lit(1))).alias("data_lines")
    )
    if not force and is_complete(spark, target):
        return counts.withColumn("copied", F.lit(False))

    landed = (
        lines.where(F.col("line_number") > 1)
        .select("source_file", "line_number", strip_cr(F.col("line")).alias("value"))
        .repartitionByRange("source_file", "line_number")
        .sortWithinPartitions("source_file", "line_number")
        .select("value", "source_file")
    )
    _write_landed(spark, landed, target)
    return counts.withColumn("copied", F.lit(True))


# Row counts of a landing, kept beside the landed files (hidden from readers).
STATS_FOLDER = "_landing_stats"


def _write_landed(spark: SparkSession, landed: DataFrame, target: str) -> None:
    """Write landed lines, counting them on the way through the write.

    The counts are observed during the write itself, so reporting the bronze
    row count later needs no second scan of the landed text.
    """
    stats = Observation("landing")
    (
        landed.observe(
            stats,
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("value") != "", F.lit(1))).alias("rows"),
        )
        .write.mode("overwrite")
        .partitionBy("source_file")
        .text(target, lineSep=LINE_SEP)
    )
    values = stats.get
    spark.createDataFrame(
        [(int(values["lines"]), int(values["rows"]))], "lines bigint, rows bigint"
    ).write.mode("overwrite").json(f"{target}/{STATS_FOLDER}")


def landed_row_count(spark: SparkSession, target: str):
    """Bronze rows of a landing as observed when it was written, or None."""
    if not path_exists(spark, f"{target}/{STATS_FOLDER}/_SUCCESS"):
        return None
    row = spark.read.schema("lines bigint, rows bigint").json(f"{target}/{STATS_FOLDER}").first()
    return None if row is None else row["rows"]


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw export files as (source_file, line), one row per data line.

    Files are read as splittable text with one column and no quoting (the
    separator is a control character the exports never contain). The reader
    drops the first line of each file even when a large file is split across
    tasks, removes CR/LF line endings and skips blank lines; a header
    repeated inside a file is kept as data.
    """
    return (
        spark.read.schema("line string")
        .option("sep", "\u0001")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxCharsPerColumn", -1)
        .option("lineSep", LINE_SEP)
        .csv(path)
        .select(F.col("_metadata.file_name").alias("source_file"), strip_cr(F.col("line")).alias("line"))
    )


def land_export_files(
    spark: SparkSession, source: str, target: str, force: bool = False
) -> DataFrame:
    """Land raw export files (delimited text with a header line) once.

    Like ``land_raw_exports`` for a table of lines, but straight from the
    files: a map-only copy with no shuffle, headers removed, one folder per
    source file. Returns one row per file with its landed lines and whether
    this run copied them.
    """
    if not path_exists(spark, source):
        raise FileNotFoundError(f"raw source not found: {source}")
    if not force and is_complete(spark, target):
        copied = False
    else:
        landed = read_export_files(spark, source).select(F.col("line").alias("value"), "source_file")
        _write_landed(spark, landed, target)
        copied = True
    return (
        read_landed_text(spark, target)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("data_lines"))
        .withColumn("copied", F.lit(copied))
    )


def preview_raw_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw lines in file then line order, unparsed.

    Header and blank lines are included; only a trailing carriage return is
    removed. Runs as a top-k, without sorting the whole input.
    """
    return (
        lines.select("source_file", "line_number", strip_cr(F.col("line")).alias("line"))
        .orderBy("source_file", "line_number")
        .limit(n)
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type) of a DataFrame's schema, 1-based."""
    spark = df.sparkSession
    rows = [
        (i + 1, f.name, schemas.type_name(f.dataType)) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def register_bronze_table(
    spark: SparkSession, landed: str, name: str = "bronze_itineraries"
) -> DataFrame:
    """Give a landed folder a queryable name with the declared bronze schema.

    The files stay where they are; the name resolves to their decoded rows.
    If the name already exists it is left unchanged. Returns the registered
    table's columns.
    """
    if not spark.catalog.tableExists(name):
        read_landed(spark, landed).createTempView(name)
    return describe_columns(spark.table(name))
