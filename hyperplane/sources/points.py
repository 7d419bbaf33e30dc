"""Point files: raw comma-separated lines to labelled (x1, x2, label) rows.

Each stored line is checked in order and gets the name of the first rule it
breaks, or no reason when it is a valid row:

* ``header``       - without white space and lower-cased it is ``feature1,feature2,label``
* ``empty``        - nothing is left after stripping white space (carriage returns included)
* ``field_count``  - it does not split into exactly three comma-separated fields
* ``not_a_number`` - a feature is not a finite decimal (sign, digits, one point,
  optional exponent; ``nan`` and ``inf`` fail)
* ``bad_label``    - the third field is not ``0`` or ``1``

Parsing is done with JVM string functions and a linear-time pattern, so a line
of any length costs time in proportion to its length.  Repeated deliveries of a
(file_name, line_no) are copies and are kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import is_finite
from hyperplane.functions.text import WHITESPACE, strip_whitespace

HEADER = "feature1,feature2,label"
# Every character has one way to match, so a damaged field of any length is rejected in linear time.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
REASONS = ["header", "empty", "field_count", "not_a_number", "bad_label"]


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw point-line table (file_name, line_no, line, received_at)."""
    return spark.read.parquet(path)


def _field(fields: Column, i: int) -> Column:
    return strip_whitespace(F.get(fields, i))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid line), ``x1``, ``x2`` and ``label`` to each line.

    The work is staged (stripped text, then fields, then numbers, then the
    reason) so that each intermediate value is computed once per line rather
    than once per rule that reads it.
    """
    staged = raw.withColumn("_text", strip_whitespace(F.col("line")))
    staged = staged.withColumn("_fields", F.split(F.col("_text"), ",", -1))
    staged = staged.withColumns({
        "_n": F.size(F.col("_fields")),
        "_f1": _field(F.col("_fields"), 0),
        "_f2": _field(F.col("_fields"), 1),
        "_f3": _field(F.col("_fields"), 2),
        "_header": F.lower(F.translate(F.col("_text"), WHITESPACE, "")) == HEADER,
    })
    staged = staged.withColumns({
        "x1": F.when(F.col("_f1").rlike(DECIMAL), F.col("_f1").try_cast("double")),
        "x2": F.when(F.col("_f2").rlike(DECIMAL), F.col("_f2").try_cast("double")),
        "label": F.when(F.col("_f3").isin("0", "1"), F.col("_f3").cast("int")),
    })
    reason = (
        F.when(F.col("_header"), F.lit("header"))
        .when(F.col("_text") == "", F.lit("empty"))
        .when(F.col("_n") != 3, F.lit("field_count"))
        .when(~(is_finite(F.col("x1")) & is_finite(F.col("x2"))), F.lit("not_a_number"))
        .when(F.col("label").isNull(), F.lit("bad_label"))
    )
    return staged.withColumn("reason", reason).drop("_text", "_fields", "_n", "_f1", "_f2", "_f3", "_header")


def valid_points(raw: DataFrame) -> DataFrame:
    """One row per valid (file_name, line_no): file_name, line_no, x1, x2, label.

    Lines are parsed before the shuffle, so only the parsed numbers (not the
    raw text, which can be very long) are exchanged to drop repeated copies.
    """
    parsed = parse_lines(raw.select("file_name", "line_no", "line"))
    return (
        parsed.filter(F.col("reason").isNull())
        .select("file_name", "line_no", "x1", "x2", "label")
        .dropDuplicates(["file_name", "line_no"])
    )


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """One row per failing (file_name, line_no): file_name, line_no, reason, line."""
    parsed = parse_lines(raw.select("file_name", "line_no", "line"))
    return (
        parsed.filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "line")
        .distinct()
    )


def point_rows(spark: SparkSession, path: str) -> DataFrame:
    """Valid point rows read from the raw table at ``path``."""
    return valid_points(read_point_lines(spark, path))


def file_summary(raw: DataFrame) -> DataFrame:
    """Per file: copies, lines, positives, negatives, rejected and has_header.

    Copies are counted per (file_name, line_no) first, then rolled up per file,
    so a large file is summed by many tasks rather than held in one.
    """
    parsed = parse_lines(raw.select("file_name", "line_no", "line"))
    code = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason")).cast("int"), F.lit(0))
    per_line = parsed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(code).alias("code"),
        F.max("label").alias("label"),
    )
    header_code = REASONS.index("header") + 1
    return per_line.groupBy("file_name").agg(
        F.max("copies").alias("copies"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("code") == 0) & (F.col("label") == 1)).alias("positives"),
        F.count_if((F.col("code") == 0) & (F.col("label") == 0)).alias("negatives"),
        F.count_if(F.col("code") > 0).alias("rejected"),
        F.bool_or(F.col("code") == header_code).alias("has_header"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB common table expressions parsing point lines the same way (checked against the jobs).
_WS = " || ".join(f"chr({ord(ch)})" for ch in map(chr, range(0x3001)) if ch.isspace())
POINT_ROWS_CTES = f"""
point_distinct AS (
  SELECT DISTINCT file_name, line_no, line FROM point_lines
), point_fields AS (
  SELECT *, trim(line, {_WS}) AS t, string_split(trim(line, {_WS}), ',') AS f
  FROM point_distinct
), point_parsed AS (
  SELECT *, trim(f[1], {_WS}) AS f1, trim(f[2], {_WS}) AS f2, trim(f[3], {_WS}) AS f3
  FROM point_fields
), point_checked AS (
  SELECT *,
    CASE WHEN regexp_matches(f1, '{DECIMAL}') THEN TRY_CAST(f1 AS DOUBLE) END AS x1,
    CASE WHEN regexp_matches(f2, '{DECIMAL}') THEN TRY_CAST(f2 AS DOUBLE) END AS x2
  FROM point_parsed
), point_reasoned AS (
  SELECT *,
    CASE WHEN lower(regexp_replace(t, '\\s', '', 'g')) = '{HEADER}' THEN 'header'
         WHEN t = '' THEN 'empty'
         WHEN len(f) <> 3 THEN 'field_count'
         WHEN NOT (coalesce(isfinite(x1), false) AND coalesce(isfinite(x2), false)) THEN 'not_a_number'
         WHEN f3 NOT IN ('0', '1') THEN 'bad_label'
    END AS reason
  FROM point_checked
), point_rows AS (
  SELECT file_name, line_no, x1, x2, CAST(f3 AS INTEGER) AS label
  FROM point_reasoned WHERE reason IS NULL
)"""
