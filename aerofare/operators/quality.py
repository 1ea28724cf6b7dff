"""Data-quality checks on raw export lines and on the bronze table.

Raw-line checks compare each file's lines with the declared header and with
what reaches bronze; bronze checks profile columns and find repeated rows.
All run as grouped aggregations; the per-file header table is joined after
being reduced to one row per file.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare import schemas
from aerofare.functions.dates import parse_date
from aerofare.functions.decode import NULL_MARKER, decode_field, strip_cr
from aerofare.operators.common import count_where, one, table_job
from aerofare.plans.storage import replace
from aerofare.sources.raw import FIELD_SEP, is_data_line
from aerofare.sources.tables import read_table, work_folder


def _clean():
    return strip_cr(F.col("line"))


def header_validation(lines: DataFrame) -> DataFrame:
    """Per file: whether line 1 names the declared columns in order, its field
    count, and how many later lines repeat the header.

    The headers, one row per file, are stored and read back, so Spark knows
    their size and can broadcast them instead of shuffling every line.
    """
    expected = FIELD_SEP.join(schemas.BRONZE_NAMES)
    spark = lines.sparkSession
    stored = work_folder(spark, "file-headers")
    lines.where(F.col("line_number") == 1).select(
        F.col("source_file").alias("hf"), _clean().alias("header")
    ).write.parquet(stored)
    headers = spark.read.parquet(stored)
    later = lines.where(F.col("line_number") != 1).select(
        "source_file", _clean().alias("text")
    )
    repeats = (
        later.join(headers, (F.col("source_file") == F.col("hf")) & (F.col("text") == F.col("header")))
        .groupBy("source_file")
        .agg(F.count(one()).alias("extra_headers"))
    )
    return (
        headers.join(repeats, F.col("hf") == F.col("source_file"), "left")
        .select(
            F.col("hf").alias("source_file"),
            (F.col("header") == F.lit(expected)).alias("header_ok"),
            F.size(F.split("header", FIELD_SEP, -1)).cast("int").alias("n_fields"),
            F.coalesce(F.col("extra_headers"), F.lit(0).cast("bigint")).alias("extra_headers"),
        )
    )


HEADER_VALIDATION_SQL = f"""
WITH l AS (SELECT source_file, line_number, regexp_replace(line, '\\r$', '') AS t FROM itinerary_lines),
h AS (SELECT source_file, t AS header FROM l WHERE line_number = 1)
SELECT h.source_file, h.header = '{FIELD_SEP.join(schemas.BRONZE_NAMES)}' AS header_ok,
       CAST(len(string_split(h.header, ',')) AS INTEGER) AS n_fields,
       (SELECT count(*) FROM l WHERE l.source_file = h.source_file AND l.line_number <> 1
          AND l.t = h.header) AS extra_headers
FROM h
"""


def file_line_reconciliation(lines: DataFrame) -> DataFrame:
    """Per file: lines, blanks, data rows, repeated data lines and bronze rows.

    Lines are grouped once by file and text, and every count follows from the
    groups: one scan, and one shuffle of lines with copies combined before it.
    """
    per_text = (
        lines.select("source_file", _clean().alias("text"), is_data_line().alias("is_data"))
        .groupBy("source_file", "text")
        .agg(F.count(one()).alias("n"), count_where(F.col("is_data")).alias("n_data"))
    )
    per_file = per_text.groupBy("source_file").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("text") == "", F.col("n"))), F.lit(0)).alias("n_blank"),
        F.sum("n_data").alias("n_bronze_rows"),
        count_where(F.col("n_data") > 0).alias("n_distinct"),
    )
    n_data = F.col("n_lines") - 1 - F.col("n_blank")
    return per_file.select(
        "source_file",
        "n_lines",
        "n_blank",
        n_data.alias("n_data"),
        (n_data - F.col("n_distinct")).alias("n_duplicate_lines"),
        "n_bronze_rows",
    )


FILE_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT source_file, line_number, regexp_replace(line, '\\r$', '') AS t FROM itinerary_lines)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE t = '') AS n_blank,
       n_lines - 1 - n_blank AS n_data,
       n_lines - 1 - n_blank - count(DISTINCT t) FILTER (WHERE line_number <> 1 AND t <> '')
         AS n_duplicate_lines,
       count(*) FILTER (WHERE line_number <> 1 AND t <> '') AS n_bronze_rows
FROM l GROUP BY 1
"""

# Columns whose bad values put a line in quarantine, by reason.
NUMBER_COLUMNS = ["elapsedDays", "baseFare", "totalFare", "seatsRemaining", "totalTravelDistance"]
BOOLEAN_COLUMNS = ["isBasicEconomy", "isRefundable", "isNonStop"]
DATE_COLUMNS = ["searchDate", "flightDate"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their cleaned text, bronze columns and quarantine reason (NULL if accepted).

    The first failing check wins: field_count, bad_number, bad_boolean,
    bad_date. A field counts as bad only if it holds a value (not empty and
    not the NULL marker) that decoding turns into NULL.
    """
    keys = ["source_file", "line_number", "text"]
    checked = NUMBER_COLUMNS + BOOLEAN_COLUMNS + DATE_COLUMNS
    split = (
        lines.where(is_data_line())
        .select("source_file", "line_number", _clean().alias("text"))
        .select("*", F.split(F.col("text"), FIELD_SEP, -1).alias("_fields"))
    )
    raw = split.select(
        *keys,
        F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(f"_{n}") for i, n in enumerate(schemas.BRONZE_NAMES)],
    )
    decoded = raw.select(
        *keys, "_n", *[f"_{n}" for n in checked],
        *[decode_field(f"_{n}", t).alias(n) for n, t in schemas.BRONZE_COLUMNS],
    )

    def any_bad(names, value=F.col):
        cond = F.lit(False)
        for n in names:
            field = F.col(f"_{n}")
            holds_value = field.isNotNull() & (field != "") & (field != F.lit(NULL_MARKER))
            cond = cond | (holds_value & value(n).isNull())
        return cond

    reason = (
        F.when(F.col("_n") != len(schemas.BRONZE_NAMES), F.lit("field_count"))
        .when(any_bad(NUMBER_COLUMNS), F.lit("bad_number"))
        .when(any_bad(BOOLEAN_COLUMNS), F.lit("bad_boolean"))
        .when(any_bad(DATE_COLUMNS, lambda n: parse_date(F.col(n))), F.lit("bad_date"))
    )
    return decoded.select(*keys, reason.alias("reason"), *schemas.BRONZE_NAMES)


def split_by_outcome(lines: DataFrame) -> DataFrame:
    """Data lines as bronze rows with their outcome, "accepted" or "quarantined".

    Quarantined lines also have their reason and their text in ``line``.
    """
    bad = F.col("reason").isNotNull()
    return classify_lines(lines).select(
        "source_file", "line_number", "reason", F.when(bad, F.col("text")).alias("line"),
        *schemas.BRONZE_NAMES,
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("accepted")).alias("outcome"),
    )


def _sql_decoded(expr, type_name):
    v = f"nullif({expr}, '\\N')"
    if type_name in ("int", "bigint"):
        sql_type = "INTEGER" if type_name == "int" else "BIGINT"
        whole = f"regexp_extract({v}, '^([+-]?)([0-9]*)', 2)"
        sign = f"regexp_extract({v}, '^([+-]?)', 1)"
        return (
            f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]*(\\.[0-9]*)?') AND regexp_matches({v}, '[0-9]')"
            f" THEN TRY_CAST({sign} || CASE WHEN {whole} = '' THEN '0' ELSE {whole} END AS {sql_type}) END"
        )
    if type_name == "boolean":
        return f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if type_name == "float":
        return (
            f"CASE WHEN regexp_full_match({v}, '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN')"
            f" THEN TRY_CAST({v} AS FLOAT) END"
        )
    return v


def _bronze_decode_sql():
    cols = ",\n       ".join(
        f"{_sql_decoded(f'a[{i + 1}]', t)} AS {n}" for i, (n, t) in enumerate(schemas.BRONZE_COLUMNS)
    )
    return f"""
WITH l AS (SELECT regexp_replace(line, '\\r$', '') AS t FROM itinerary_lines WHERE line_number <> 1),
f AS (SELECT string_split(t, ',') AS a FROM l WHERE t <> '')
SELECT {cols}
FROM f
"""


# DuckDB statement of the lenient bronze decode of the raw export lines.
BRONZE_DECODE_SQL = _bronze_decode_sql()


def _quarantine_sql():
    pos = {n: i + 1 for i, n in enumerate(schemas.BRONZE_NAMES)}
    types = dict(schemas.BRONZE_COLUMNS)

    def bad(names, decoded):
        parts = []
        for n in names:
            raw = f"a[{pos[n]}]"
            parts.append(f"({raw} IS NOT NULL AND {raw} <> '' AND {raw} <> '\\N' AND ({decoded(raw, n)}) IS NULL)")
        return " OR ".join(parts)

    num = bad(NUMBER_COLUMNS, lambda r, n: _sql_decoded(r, types[n]))
    boo = bad(BOOLEAN_COLUMNS, lambda r, n: _sql_decoded(r, "boolean"))
    dat = bad(
        DATE_COLUMNS,
        lambda r, n: f"try_strptime(regexp_extract({r}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d')",
    )
    return f"""
WITH l AS (SELECT source_file, line_number, regexp_replace(line, '\\r$', '') AS t
           FROM itinerary_lines WHERE line_number <> 1),
f AS (SELECT source_file, line_number, t, string_split(t, ',') AS a FROM l WHERE t <> ''),
r AS (SELECT source_file, line_number, t,
        CASE WHEN len(a) <> 27 THEN 'field_count'
             WHEN {num} THEN 'bad_number'
             WHEN {boo} THEN 'bad_boolean'
             WHEN {dat} THEN 'bad_date' END AS reason
      FROM f)
SELECT source_file, line_number, reason, t AS line FROM r WHERE reason IS NOT NULL
"""


# DuckDB statement of the quarantined lines and their reasons.
QUARANTINE_BAD_LINES_SQL = _quarantine_sql()


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and exact distinct non-NULL values.

    The table is unpivoted to (column, value) and counted per distinct pair
    with partial aggregation, so one pass covers every column and a frequent
    value is combined on each task before it is shuffled.
    """
    fields = df.schema.fields

    def as_text(f):
        # Floating values are compared by value: adding 0.0 turns -0.0 into 0.0.
        if schemas.type_name(f.dataType) in ("float", "double"):
            return (F.col(f.name).cast("double") + F.lit(0.0)).cast("string")
        return F.col(f.name).cast("string")

    cells = F.array(*[
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            as_text(f).alias("value"),
            F.lit(schemas.type_name(f.dataType) == "string").alias("is_text"),
        )
        for i, f in enumerate(fields)
    ])
    per_value = (
        df.select(F.explode(cells).alias("c"))
        .select("c.*")
        .groupBy("pos", "column_name", "value", "is_text")
        .agg(F.count(one()).alias("n"))
    )
    return (
        per_value.groupBy("pos", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
            F.coalesce(
                F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0)
            ).alias("n_empty"),
            F.count("value").alias("n_distinct"),
        )
        .select(
            "column_name",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_null").cast("bigint").alias("n_null"),
            F.col("n_empty").cast("bigint").alias("n_empty"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
        )
    )


def _null_profile_sql():
    parts = []
    for n, t in schemas.BRONZE_COLUMNS:
        empty = f"count(*) FILTER (WHERE {n} = '')" if t == "string" else "0"
        parts.append(
            f"SELECT '{n}' AS column_name, count(*) AS n_rows, count(*) - count({n}) AS n_null,"
            f" CAST({empty} AS BIGINT) AS n_empty, count(DISTINCT {n}) AS n_distinct FROM itineraries"
        )
    return "\nUNION ALL\n".join(parts)


# DuckDB statement of the per-column profile of the bronze table.
COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) that occur twice or more.

    One grouping on all columns, so the table is read and shuffled once; copies
    met by the same task are combined before the shuffle.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(one()).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("legId", "searchDate", "fareBasisCode", "copies")
    )


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT legId, searchDate, fareBasisCode, count(*) AS copies
FROM itineraries GROUP BY {", ".join(schemas.BRONZE_NAMES)} HAVING count(*) >= 2
"""


header_validation_job = table_job(header_validation, "itinerary_lines")
file_line_reconciliation_job = table_job(file_line_reconciliation, "itinerary_lines")
column_null_profile_job = table_job(column_null_profile)
exact_duplicate_rows_job = table_job(exact_duplicate_rows)


def quarantine_bad_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw export lines into a quarantine table and accepted bronze rows.

    Each data line is decoded and judged once, without a shuffle, and written
    to a new folder partitioned by outcome: the accepted partition holds the
    bronze rows, the other one the quarantine. The number of lines of either
    outcome is stored beside them. Returns the quarantine, read back.
    """
    root = work_folder(spark, "quarantine")
    judged = split_by_outcome(read_table(spark, folder, "itinerary_lines"))
    judged.write.partitionBy("outcome").parquet(f"{root}/lines")
    stored = spark.read.schema(judged.schema).parquet(f"{root}/lines")
    counts = stored.groupBy().agg(
        count_where(F.col("outcome") == "accepted").alias("n_accepted"),
        count_where(F.col("outcome") == "quarantined").alias("n_quarantined"),
    )
    replace(counts, f"{root}/counts")
    return stored.where(F.col("outcome") == "quarantined").select(
        "source_file", "line_number", "reason", "line"
    )
