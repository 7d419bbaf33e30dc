"""Pet measurements: raw deliveries to one current, labelled row per measurement.

Deliveries can repeat (exact re-deliveries) and correct earlier rows (same
``measure_id``, later ``loaded_at``).  The current row of a measurement is the
delivered row with the greatest ``loaded_at``.  Species is typed by people, so
it is NFKC-folded, stripped and lower-cased before it becomes a label:
'dog' is the positive class (1), 'cat' the negative one (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperplane.functions.numeric import is_finite
from hyperplane.functions.text import fold

RAW_COLUMNS = [
    "measure_id", "pet_id", "clinic_id", "species", "whisker_length",
    "ear_flappiness_index", "measured_at", "loaded_at", "note",
]

RAW_SCHEMA = ("measure_id bigint, pet_id bigint, clinic_id bigint, species string, whisker_length double, "
              "ear_flappiness_index double, measured_at timestamp, loaded_at timestamp, note string")

# species_code values: the label, or UNKNOWN for a typed value that is neither dog nor cat.
UNKNOWN = -1
# Values that measuring devices store when they have none.
DEVICE_CODES = (-1.0, 9999.0)

# Ids of one range agree in all but this many low bits.
ID_RANGE_BITS = 20
ID_RANGES = 8192


def read_pet_measurements(spark: SparkSession, path: str) -> DataFrame:
    """The raw pet measurement table."""
    return spark.read.parquet(path)


def species_code(species: Column) -> Column:
    """1 for dog, 0 for cat, -1 for any other typed value, null when species is null."""
    folded = fold(species)
    return (
        F.when(species.isNull(), F.lit(None).cast("int"))
        .when(folded == "dog", F.lit(1))
        .when(folded == "cat", F.lit(0))
        .otherwise(F.lit(UNKNOWN))
    )


def current_measurements(raw: DataFrame) -> DataFrame:
    """One current row per measure_id with the fields the classifiers use.

    Columns: measure_id, clinic_id, measured_at, species_code, x1, x2.

    Species is reduced to a small integer code *before* the shuffle, so every
    aggregate buffer is fixed-width: Spark runs a hash aggregate with map-side
    partial aggregation (re-deliveries collapse before they are shuffled) and
    only ~48 bytes per row cross the network.  Rows sharing a ``loaded_at`` for
    one ``measure_id`` are copies, so ``max_by`` picks the same values whichever
    copy it meets first.
    """
    coded = raw.select(
        "measure_id",
        "loaded_at",
        "clinic_id",
        "measured_at",
        species_code(F.col("species")).alias("species_code"),
        F.col("whisker_length").alias("x1"),
        F.col("ear_flappiness_index").alias("x2"),
    )
    fields = ["clinic_id", "measured_at", "species_code", "x1", "x2"]
    return coded.groupBy("measure_id").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in fields]
    )


def latest_raw_rows(raw: DataFrame, *within: str) -> DataFrame:
    """The current delivered row per measure_id with every raw column unchanged.

    Used where raw text must survive (quarantine, upserts); it shuffles whole
    rows once and keeps the first row per key by ``loaded_at`` descending.
    Rows that are dealt out by the columns ``within``, which are the same in all
    rows of a measurement, stay where they are.
    """
    w = Window.partitionBy(*within, "measure_id").orderBy(F.col("loaded_at").desc())
    return (
        raw.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def id_range() -> Column:
    """Number of the range of about a million neighbouring measurement ids that a row belongs to.

    Partitioned by it, a table gives up only few partitions to a delivery of
    recent measurements.  Numbers repeat after ``ID_RANGES`` ranges, so there
    are never more partitions than that, whatever the ids are.
    """
    return F.pmod(F.shiftright("measure_id", ID_RANGE_BITS), F.lit(ID_RANGES)).cast("int")


def features_finite() -> Column:
    return is_finite(F.col("x1")) & is_finite(F.col("x2"))


def without_device_codes() -> Column:
    """Neither feature is one of the codes that devices store in place of a value."""
    return ~F.col("x1").isin(*DEVICE_CODES) & ~F.col("x2").isin(*DEVICE_CODES)


def versions(raw: DataFrame) -> DataFrame:
    """Every delivered version of every measurement once, with the time ``replaced_at`` the next one was loaded.

    Columns: measure_id, pet_id, clinic_id, measured_at, loaded_at, replaced_at
    (null for the current version), species_code, x1, x2.
    """
    coded = raw.select(
        "measure_id", "pet_id", "clinic_id", "measured_at", "loaded_at",
        species_code(F.col("species")).alias("species_code"),
        F.col("whisker_length").alias("x1"), F.col("ear_flappiness_index").alias("x2"),
    ).dropDuplicates(["measure_id", "loaded_at"])
    later = Window.partitionBy("measure_id").orderBy("loaded_at")
    return coded.withColumn("replaced_at", F.lead("loaded_at").over(later))


def usable_rows(current: DataFrame) -> DataFrame:
    """Labelled rows with both features finite.

    Columns: id (= measure_id), clinic_id, measured_at, label, x1, x2.
    """
    return (
        current.filter(F.col("species_code").isin(0, 1) & features_finite())
        .select(
            F.col("measure_id").alias("id"),
            "clinic_id",
            "measured_at",
            F.col("species_code").alias("label"),
            "x1",
            "x2",
        )
    )


def scorable_rows(current: DataFrame) -> DataFrame:
    """Current rows with both features finite, labelled or not (species plays no part)."""
    return current.filter(features_finite())


def pet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Usable labelled pet rows read from the raw table at ``path``."""
    return usable_rows(current_measurements(read_pet_measurements(spark, path)))


def checked_measurements(raw: DataFrame) -> DataFrame:
    """The current row of every measurement with the ``reason`` to reject it, null where there is none.

    A row is rejected for a null, NaN or infinite feature ('bad_feature') or,
    failing that, for a typed species that is neither dog nor cat
    ('unknown_species').  Only rejected rows keep the raw text of ``species``,
    so little text crosses the shuffle.
    """
    coded = raw.select(
        "measure_id", "loaded_at", "clinic_id", "measured_at", "species",
        species_code(F.col("species")).alias("species_code"),
        F.col("whisker_length").alias("x1"), F.col("ear_flappiness_index").alias("x2"))
    reason = (
        F.when(~features_finite(), F.lit("bad_feature"))
        .when(F.col("species_code") == UNKNOWN, F.lit("unknown_species"))
    )
    return latest_raw_rows(coded.withColumn("reason", reason).withColumn(
        "species", F.when(F.col("reason").isNotNull(), F.col("species"))))


def accepted(checked: DataFrame) -> DataFrame:
    """measure_id, clinic_id, measured_at, label (null when unlabelled), x1, x2 of the rows without a fault."""
    return checked.filter(F.col("reason").isNull()).select(
        "measure_id", "clinic_id", "measured_at", F.col("species_code").alias("label"), "x1", "x2")


def rejected(checked: DataFrame) -> DataFrame:
    """measure_id, reason, species (raw text) of the rows with a fault."""
    return checked.filter(F.col("reason").isNotNull()).select("measure_id", "reason", "species")


def quarantine(raw: DataFrame) -> DataFrame:
    """Current measurements rejected at ingest, with the reason and raw species text."""
    return rejected(checked_measurements(raw))


# ---------------------------------------------------------------- reference SQL
# DuckDB common table expressions defining the current and usable pet rows, used to
# check the jobs against an independent engine.  DuckDB has no NFKC function;
# the full-width forms U+FF01..U+FF5E (and U+3000) are mapped to ASCII, which
# is what NFKC does to them.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "
# White space characters as a DuckDB expression (some cannot appear raw in a literal).
WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in map(chr, range(0x3001)) if ch.isspace())
SPECIES_FOLD_SQL = (
    f"lower(trim(translate(species, '{_FULL_WIDTH}', '{_HALF_WIDTH.replace(chr(39), chr(39) * 2)}'), "
    f"{WHITESPACE_SQL}))"
)
PET_ROWS_CTES = f"""
pet_current AS (
  SELECT * FROM pet_measurements
  QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY loaded_at DESC) = 1
), pet_coded AS (
  SELECT *, whisker_length AS x1, ear_flappiness_index AS x2,
         CASE WHEN species IS NULL THEN NULL
              WHEN {SPECIES_FOLD_SQL} = 'dog' THEN 1
              WHEN {SPECIES_FOLD_SQL} = 'cat' THEN 0
              ELSE -1 END AS species_code,
         coalesce(isfinite(whisker_length), false)
           AND coalesce(isfinite(ear_flappiness_index), false) AS finite
  FROM pet_current
), pet_usable AS (
  SELECT measure_id AS id, clinic_id, species_code AS label, x1, x2
  FROM pet_coded WHERE species_code IN (0, 1) AND finite
)"""
