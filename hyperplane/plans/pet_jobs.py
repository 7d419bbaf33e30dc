"""Jobs over pet measurements: ingest, labelled features, profiles and stand-ins.

Every job takes the folder holding the tables and reads ``pet_measurements``
(and ``clinics`` where names are shown).  "Usable rows" are the current row
per measurement (latest ``loaded_at``) whose species folds to dog or cat and
whose two features are finite; x1 is whisker_length and x2 is
ear_flappiness_index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.operators import features as feat
from hyperplane.session import read_if_present, replace_partitions, table_path, work_path
from hyperplane.sources import pets
from hyperplane.sources.pets import PET_ROWS_CTES as _P
from hyperplane.sources.synthetic import GaussianClass, gaussian_classes

FEATURE_NAMES = ["whisker_length", "ear_flappiness_index"]


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return pets.pet_rows(spark, table_path(data_dir, "pet_measurements"))


def _clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    # clinics is a fixed-size dimension, so broadcasting it is always safe.
    return F.broadcast(spark.read.parquet(table_path(data_dir, "clinics"))
                       .select("clinic_id", "clinic_name"))


def assemble_pet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, features [x1, x2], label for every usable pet row."""
    return feat.assemble(_usable(spark, data_dir), "id", ["x1", "x2"], "label")


def add_intercept_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, features [1.0, x1, x2], label for every usable pet row."""
    return feat.add_intercept(assemble_pet_features(spark, data_dir))


def union_species_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dog table then the cat table, renumbered 0..n-1, old id kept as source_id."""
    rows = assemble_pet_features(spark, data_dir)
    dogs = rows.filter(F.col("label") == 1).drop("label")
    cats = rows.filter(F.col("label") == 0).drop("label")
    return feat.union_classes(dogs, cats, order_col="id")


def scale_features_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, s1, s2, label with both features rescaled to span [-1, 1]."""
    rows = _usable(spark, data_dir).cache()
    scaled = feat.scale_unit_range(rows, ["x1", "x2"], ["s1", "s2"])
    return scaled.select("id", "s1", "s2", "label")


def feature_ranges(spark: SparkSession, data_dir: str, pad: float = 0.0) -> DataFrame:
    """position (0 = x1, 1 = x2), lo = min - pad, hi = max + pad over usable rows."""
    return feat.feature_bounds(_usable(spark, data_dir), ["x1", "x2"], pad)


def ingest_pet_measurements(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Current labelled table (label null for unlabelled rows); quarantine written beside it.

    Writes ``current`` and ``quarantine`` tables under ``out_dir`` (a fresh
    folder below the checkpoint folder by default) and returns the current
    table read back.
    """
    raw = pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements"))
    out = out_dir or work_path(spark, "pet_ingest")
    checked = pets.checked_measurements(raw).persist()  # both tables come from one pass over the deliveries
    pets.accepted(checked).write.mode("overwrite").parquet(f"{out}/current")
    pets.rejected(checked).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.unpersist()
    return spark.read.parquet(f"{out}/current")


def pet_measurement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """measure_id, reason, species for current rows rejected at ingest."""
    raw = pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements"))
    return pets.quarantine(raw)


def clinic_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (clinic, label), per clinic and overall, with clinic names.

    The big table is counted once per (clinic_id, label); subtotals roll up
    that small result instead of re-expanding every row.
    """
    current = pets.current_measurements(
        pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements")))
    label = F.when(F.col("species_code").isin(0, 1), F.col("species_code"))
    base = current.groupBy("clinic_id", label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    rolled = base.rollup("clinic_id", "label").agg(
        F.sum("rows").alias("rows"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("label"))
             .when(F.col("_gid") == 1, F.lit("clinic")).otherwise(F.lit("all")))
    named = rolled.join(_clinics(spark, data_dir), "clinic_id", "left")
    return named.select(
        "clinic_id", F.when(F.col("_gid") < 3, F.col("clinic_name")).alias("clinic_name"),
        F.col("label").cast("int"), level.alias("level"), F.col("rows").cast("long"))


def class_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, feature, rows, mean, sample variance (null for a single row)."""
    rows = _usable(spark, data_dir)
    agg = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("m1"), F.var_samp("x1").alias("v1"),
        F.avg("x2").alias("m2"), F.var_samp("x2").alias("v2"))
    stacked = F.explode(F.array(
        F.struct(F.lit(FEATURE_NAMES[0]).alias("feature"), F.col("m1").alias("mean"), F.col("v1").alias("variance")),
        F.struct(F.lit(FEATURE_NAMES[1]).alias("feature"), F.col("m2").alias("mean"), F.col("v2").alias("variance")),
    ))
    return agg.select("label", "rows", stacked.alias("s")).select(
        F.col("label").cast("int"), "s.feature", "rows", "s.mean",
        F.when(F.col("rows") > 1, F.col("s.variance")).alias("variance"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, feature, month, rows, mean, variance of usable rows per measurement month.

    Watches the two-Gaussian picture over time: a class whose mean or spread
    moves from month to month points at changed measuring practice.
    """
    rows = _usable(spark, data_dir).withColumn("month", F.trunc("measured_at", "month"))
    agg = rows.groupBy("label", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("m1"), F.var_samp("x1").alias("v1"),
        F.avg("x2").alias("m2"), F.var_samp("x2").alias("v2"))
    stacked = F.explode(F.array(
        F.struct(F.lit(FEATURE_NAMES[0]).alias("feature"), F.col("m1").alias("mean"), F.col("v1").alias("variance")),
        F.struct(F.lit(FEATURE_NAMES[1]).alias("feature"), F.col("m2").alias("mean"), F.col("v2").alias("variance")),
    ))
    return agg.select("label", "month", "rows", stacked.alias("s")).select(
        F.col("label").cast("int"), "s.feature", "month", "rows", "s.mean",
        F.when(F.col("rows") > 1, F.col("s.variance")).alias("variance"))


def clinic_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """clinic_id, label, clinic_name, rows, mean_x1, mean_x2 over usable rows."""
    rows = _usable(spark, data_dir)
    agg = rows.groupBy("clinic_id", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("x1").alias("mean_x1"), F.avg("x2").alias("mean_x2"))
    return agg.join(_clinics(spark, data_dir), "clinic_id", "left").select(
        "clinic_id", F.col("label").cast("int"), "clinic_name", "rows", "mean_x1", "mean_x2")


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                             accuracy: int = 100_000) -> DataFrame:
    """feature, probability, value: approximate quantiles (rank error <= n / accuracy)."""
    rows = _usable(spark, data_dir)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = rows.agg(F.percentile_approx("x1", probs, accuracy).alias("q1"),
                   F.percentile_approx("x2", probs, accuracy).alias("q2"))
    out = []
    for name, col in zip(FEATURE_NAMES, ["q1", "q2"]):
        out.append(agg.select(F.lit(name).alias("feature"),
                              F.posexplode(col).alias("k", "value")))
    both = out[0].unionByName(out[1])
    return both.select("feature", probs[F.col("k")].alias("probability"), "value")


def gaussian_stand_in_job(spark: SparkSession, data_dir: str, seed: int = 11,
                          out_dir: str | None = None) -> DataFrame:
    """Generate two Gaussian classes shaped like the usable pet rows and report their moments.

    The per-class count, mean and sample deviation of each feature are
    measured on the pet rows (one small aggregate), a table of the same sizes
    is generated in parallel and written, and its moments are returned:
    label, feature, rows, mean, sd.
    """
    rows = _usable(spark, data_dir)
    stats = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.stddev_samp("x1").alias("s1"),
        F.avg("x2").alias("m2"), F.stddev_samp("x2").alias("s2")).orderBy(F.col("label").desc()).collect()
    classes = [GaussianClass(int(r["label"]), int(r["n"]), (r["m1"], r["m2"]),
                             (r["s1"] or 0.0, r["s2"] or 0.0)) for r in stats]
    generated = gaussian_classes(spark, classes, seed)
    out = out_dir or work_path(spark, "gaussian_stand_in")
    generated.write.mode("overwrite").parquet(out)
    table = spark.read.parquet(out)
    agg = table.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("features")[0]).alias("m1"), F.stddev_samp(F.col("features")[0]).alias("s1"),
        F.avg(F.col("features")[1]).alias("m2"), F.stddev_samp(F.col("features")[1]).alias("s2"))
    stacked = F.explode(F.array(
        F.struct(F.lit(FEATURE_NAMES[0]).alias("feature"), F.col("m1").alias("mean"), F.col("s1").alias("sd")),
        F.struct(F.lit(FEATURE_NAMES[1]).alias("feature"), F.col("m2").alias("mean"), F.col("s2").alias("sd")),
    ))
    return agg.select("label", "rows", stacked.alias("s")).select(
        F.col("label").cast("int"), "s.feature", "rows", "s.mean", "s.sd")


# ---------------------------------------------------------------- upserts

def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Merge a delivery batch into the current table kept under ``table_dir``.

    The table is plain Parquet, partitioned by ranges of measure_id.  A merge
    reads the partitions that the batch touches, keeps per measure_id the row
    with the greatest loaded_at, and puts the result in their place.  Applying
    a batch again gives the same rows.  Spark moves the finished files at the
    very end; if its driver is lost in that moment, load the table anew from
    the deliveries.
    """
    batch = batch.select(*pets.RAW_COLUMNS, pets.id_range().alias("id_range"))
    touched = [r[0] for r in batch.select("id_range").distinct().collect()]  # at most pets.ID_RANGES numbers
    stored = _current_table(spark, table_dir).where(F.col("id_range").isin(touched))
    # Rows move once: a task merges whole stretches of neighbouring ids and writes a file for each.
    stretch = F.shiftright("measure_id", pets.ID_RANGE_BITS).alias("stretch")
    rows = stored.unionByName(batch).select("*", stretch).repartition("stretch")
    replace_partitions(pets.latest_raw_rows(rows, "stretch").drop("stretch"), table_dir, "id_range")


def _current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = f"{pets.RAW_SCHEMA}, id_range int"
    stored = read_if_present(spark, table_dir, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def current_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per measure_id with every raw column."""
    return _current_table(spark, table_dir).select(*pets.RAW_COLUMNS)


def upsert_pet_measurements(spark: SparkSession, data_dir: str, batches: int = 3,
                            table_dir: str | None = None) -> DataFrame:
    """Apply the deliveries as ``batches`` loaded_at-ordered batches, the last one twice.

    Batch edges are approximate loaded_at quantiles; any split gives the same
    final table.  Returns the final current table (all raw columns).
    """
    raw = pets.read_pet_measurements(spark, table_path(data_dir, "pet_measurements"))
    loaded = F.col("loaded_at").cast("double")
    edges = raw.agg(F.percentile_approx(loaded, [i / batches for i in range(1, batches)], 1000)).collect()[0][0] or []
    target = table_dir or work_path(spark, "pet_current")
    lower = None
    parts = []
    for edge in list(edges) + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (loaded > F.lit(lower))
        if edge is not None:
            cond = cond & (loaded <= F.lit(edge))
        parts.append(raw.filter(cond))
        lower = edge
    for part in parts:
        merge_batch(spark, target, part)
    merge_batch(spark, target, parts[-1])
    return current_snapshot(spark, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)
ASSEMBLED_PET_FEATURES_SQL = f"WITH {_P} SELECT id, [x1, x2] AS features, label FROM pet_usable"

PET_FEATURES_WITH_INTERCEPT_SQL = f"WITH {_P} SELECT id, [1.0, x1, x2] AS features, label FROM pet_usable"

STACKED_SPECIES_SQL = f"""WITH {_P}
SELECT row_number() OVER (ORDER BY label DESC, id) - 1 AS id, [x1, x2] AS features, label, id AS source_id
FROM pet_usable"""

UNIT_RANGE_FEATURES_SQL = f"""WITH {_P}, b AS (
  SELECT min(x1) lo1, max(x1) hi1, min(x2) lo2, max(x2) hi2 FROM pet_usable)
SELECT id,
  CASE WHEN hi1 = lo1 THEN 0.0 ELSE 2.0 * (x1 - lo1) / (hi1 - lo1) - 1.0 END AS s1,
  CASE WHEN hi2 = lo2 THEN 0.0 ELSE 2.0 * (x2 - lo2) / (hi2 - lo2) - 1.0 END AS s2, label
FROM pet_usable, b"""

FEATURE_RANGES_SQL = f"""WITH {_P}
SELECT 0 AS position, min(x1) AS lo, max(x1) AS hi FROM pet_usable
UNION ALL SELECT 1, min(x2), max(x2) FROM pet_usable"""

CURRENT_PET_TABLE_SQL = f"""WITH {_P}
SELECT measure_id, clinic_id, measured_at, CASE WHEN species_code >= 0 THEN species_code END AS label, x1, x2
FROM pet_coded WHERE finite AND (species_code IS NULL OR species_code >= 0)"""

PET_QUARANTINE_SQL = f"""WITH {_P}
SELECT measure_id, CASE WHEN NOT finite THEN 'bad_feature' ELSE 'unknown_species' END AS reason, species
FROM pet_coded WHERE NOT finite OR species_code = -1"""

CURRENT_RAW_PETS_SQL = f"""WITH {_P}
SELECT measure_id, pet_id, clinic_id, species, whisker_length, ear_flappiness_index, measured_at, loaded_at, note
FROM pet_current"""

CLINIC_LABEL_COUNTS_SQL = f"""WITH {_P}, base AS (
  SELECT clinic_id, CASE WHEN species_code IN (0, 1) THEN species_code END AS label, count(*) AS rows
  FROM pet_coded GROUP BY ALL)
SELECT b.clinic_id, c.clinic_name, b.label, 'label' AS level, b.rows
FROM base b LEFT JOIN clinics c USING (clinic_id)
UNION ALL
SELECT b.clinic_id, any_value(c.clinic_name), NULL, 'clinic', sum(b.rows)
FROM base b LEFT JOIN clinics c USING (clinic_id) GROUP BY b.clinic_id
UNION ALL SELECT NULL, NULL, NULL, 'all', sum(rows) FROM base"""

CLASS_FEATURE_MOMENTS_SQL = f"""WITH {_P}
SELECT label, 'whisker_length' AS feature, count(*) AS rows, avg(x1) AS mean,
       CASE WHEN count(*) > 1 THEN var_samp(x1) END AS variance FROM pet_usable GROUP BY label
UNION ALL
SELECT label, 'ear_flappiness_index', count(*), avg(x2),
       CASE WHEN count(*) > 1 THEN var_samp(x2) END FROM pet_usable GROUP BY label"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH {_P}, m AS (
  SELECT u.*, CAST(date_trunc('month', c.measured_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM pet_usable u JOIN pet_current c ON c.measure_id = u.id)
SELECT label, 'whisker_length' AS feature, month, count(*) AS rows, avg(x1) AS mean,
       CASE WHEN count(*) > 1 THEN var_samp(x1) END AS variance FROM m GROUP BY label, month
UNION ALL
SELECT label, 'ear_flappiness_index', month, count(*), avg(x2),
       CASE WHEN count(*) > 1 THEN var_samp(x2) END FROM m GROUP BY label, month"""

CLINIC_FEATURE_PROFILE_SQL = f"""WITH {_P}
SELECT u.clinic_id, u.label, any_value(c.clinic_name) AS clinic_name, count(*) AS rows,
       avg(x1) AS mean_x1, avg(x2) AS mean_x2
FROM pet_usable u LEFT JOIN clinics c USING (clinic_id) GROUP BY u.clinic_id, u.label"""
