"""Jobs over raw point-file lines: ingest, quarantine, summaries, features, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.operators import features as feat
from hyperplane.session import table_path, work_path
from hyperplane.sources import points
from hyperplane.sources.points import POINT_ROWS_CTES as _Q
from hyperplane.sources.csv import read_labeled_csv, write_labeled_csv
from hyperplane.sources.synthetic import RingBand, add_boundary_noise, ring_classes


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.read_point_lines(spark, table_path(data_dir, "point_lines"))


def valid_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.valid_points(_raw(spark, data_dir))


def ingest_point_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """file_name, line_no, x1, x2, label for valid lines; writes the table and the quarantine.

    The raw table is read with an explicit schema; both outputs are written
    under ``out_dir`` and the labelled table is returned read back.
    """
    raw = spark.read.schema(
        "file_name string, line_no bigint, line string, received_at timestamp"
    ).parquet(table_path(data_dir, "point_lines"))
    out = out_dir or work_path(spark, "point_ingest")
    points.valid_points(raw).write.mode("overwrite").parquet(f"{out}/points")
    points.quarantined_lines(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/points")


def point_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_name, line_no, reason, line for every line that is not a valid row."""
    return points.quarantined_lines(_raw(spark, data_dir))


def point_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: copies, lines, positives, negatives, rejected, has_header."""
    return points.file_summary(_raw(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per label plus a total row with label null."""
    rows = valid_point_rows(spark, data_dir)
    per_label = rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = per_label.agg(F.lit(None).cast("int").alias("label"),
                          F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))
    return per_label.select(F.col("label").cast("int"), "rows").unionByName(total)


def clip_point_features(spark: SparkSession, data_dir: str, lo: float = -0.9,
                        hi: float = 0.999) -> DataFrame:
    """Valid rows with x1 and x2 clamped into [lo, hi]."""
    return feat.clip_columns(valid_point_rows(spark, data_dir), ["x1", "x2"], lo, hi)


def polynomial_features(spark: SparkSession, data_dir: str, power: int = 2) -> DataFrame:
    """file_name, line_no, features (all monomials up to ``power``), label."""
    rows = valid_point_rows(spark, data_dir)
    return feat.expand_polynomial(rows, power=power).select("file_name", "line_no", "features", "label")


def append_boundary_noise(spark: SparkSession, data_dir: str, m: int = 1, seed: int = 7) -> DataFrame:
    """Valid rows (is_noise false) plus 4m mislabelled rows near the boundary."""
    return add_boundary_noise(valid_point_rows(spark, data_dir), m=m, seed=seed)


def disc_ring_stand_in_job(spark: SparkSession, data_dir: str, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """id, band, x1, x2, label: a generated disc and ring with as many rows per label as the valid rows.

    About a thirtieth of each label lies mislabelled at the other shape's edge.
    The rows are also written as CSV, and their counts per label beside them.
    """
    sizes = {r["label"]: r["rows"] for r in label_counts(spark, data_dir).collect()}
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    names = ["disc", "ring", "disc_noise", "ring_noise"]
    bands = [RingBand(ones - ones // 30, 0.0, 0.3, 0.05, 1), RingBand(zeros - zeros // 31, 0.4, 0.8, 0.05, 0),
             RingBand(zeros // 31, 0.25, 0.35, 0.03, 0), RingBand(ones // 30, 0.4, 0.5, 0.03, 1)]
    rows = ring_classes(spark, bands, seed, stream="stand_in").select(
        (F.col("seq") - 1).cast("long").alias("id"),
        F.element_at(F.array(*map(F.lit, names)), F.col("band") + 1).alias("band"), "x1", "x2", "label")
    out = out_dir or work_path(spark, "disc_ring")
    write_labeled_csv(rows, f"{out}/points", ["x1", "x2"])
    rows.rollup("label").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/counts")
    return rows


def export_labeled_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows as a headed CSV folder (replacing earlier output) and read it back."""
    out = out_dir or work_path(spark, "labeled_csv")
    rows = valid_point_rows(spark, data_dir)
    write_labeled_csv(rows, out, ["x1", "x2"])
    return read_labeled_csv(spark, out, n_features=2, header=True)


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALID_POINT_ROWS_SQL = f"WITH {_Q} SELECT file_name, line_no, x1, x2, label FROM point_rows"

CLIPPED_POINT_ROWS_SQL = f"""WITH {_Q}
SELECT file_name, line_no, greatest(-0.9, least(0.999, x1)) AS x1,
       greatest(-0.9, least(0.999, x2)) AS x2, label FROM point_rows"""

POINT_LABEL_COUNTS_SQL = f"""WITH {_Q}
SELECT label, count(*) AS rows FROM point_rows GROUP BY label
UNION ALL SELECT NULL, count(*) FROM point_rows"""

QUARANTINED_POINT_LINES_SQL = f"""WITH {_Q}
SELECT file_name, line_no, reason, line FROM point_reasoned WHERE reason IS NOT NULL"""

POINT_FILE_SUMMARY_SQL = f"""WITH {_Q}, copies AS (
  SELECT file_name, line_no, count(*) AS n FROM point_lines GROUP BY ALL)
SELECT r.file_name, max(c.n) AS copies, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL AND f3 = '1') AS positives,
       count(*) FILTER (WHERE reason IS NULL AND f3 = '0') AS negatives,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       bool_or(coalesce(reason = 'header', false)) AS has_header
FROM point_reasoned r JOIN copies c USING (file_name, line_no) GROUP BY r.file_name"""

POWER_2_TERMS_SQL = f"""WITH {_Q}
SELECT file_name, line_no,
  [1.0, x1, x2, pow(x1, 2) * pow(x2, 0), pow(x1, 1) * pow(x2, 1), pow(x1, 0) * pow(x2, 2)] AS features,
  label FROM point_rows"""

EXPORTED_CSV_ROWS_SQL = f"WITH {_Q} SELECT x1 AS feature1, x2 AS feature2, label FROM point_rows"
