"""Streaming jobs: the tables are read with ``readStream`` and processed per micro-batch.

Each job runs its stream with ``trigger(availableNow=True)`` and a checkpoint
location below the shared checkpoint folder, so a stopped job restarted with
the same folders continues where it left off.  Each batch is stored as a
partition of its own, which a replay of the batch replaces.  What a batch costs
depends on its own rows; rows delivered by several batches are told apart when
a table is read.  Each job returns its final result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperplane.functions.numeric import logistic_prediction, sigmoid
from hyperplane.operators import onehot
from hyperplane.operators.features import clip_columns
from hyperplane.operators.multimodel import error_counts
from hyperplane.operators.scoring import linear_score, polynomial_scores
from hyperplane.session import read_if_present, table_path, work_path
from hyperplane.sources import models as M
from hyperplane.sources import pets, points
from hyperplane.streaming.tables import read_epochs, write_epoch

PET_SCHEMA = ("measure_id bigint, pet_id bigint, clinic_id bigint, species string, "
              "whisker_length double, ear_flappiness_index double, measured_at timestamp, "
              "loaded_at timestamp, note string")
POINT_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"
EMPLOYEE_SCHEMA = ("employee_id bigint, gender string, remarks string, office string, "
                   "grade string, joined_at timestamp")


def read_stream(spark: SparkSession, data_dir: str, table: str, schema: str,
                files_per_trigger: int = 16) -> DataFrame:
    """A stream over the Parquet files of ``table`` in ``data_dir``, with an explicit schema.

    The table is a folder of files, to which more may be added between runs, or
    a single file; a stream has to read the latter from the folder above.
    """
    path = table_path(data_dir, table)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if any(name.endswith(f"/{table}.parquet") for name in spark.read.schema(schema).parquet(path).inputFiles()):
        return stream.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return stream.parquet(path)


def run_to_end(stream: DataFrame, process, checkpoint: str, output: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output).foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- point lines

def stream_ingest_point_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """file_name, line_no, x1, x2, label: valid lines kept once each; rejects quarantined.

    Rejected lines stand in the table ``quarantine`` with their reason, once for
    each batch that delivered them.
    """
    base = folder or work_path(spark, "stream_points")

    def process(batch: DataFrame, epoch: int) -> None:
        write_epoch(points.valid_points(batch), f"{base}/points", epoch)
        write_epoch(points.quarantined_lines(batch), f"{base}/quarantine", epoch)

    run_to_end(read_stream(spark, data_dir, "point_lines", POINT_SCHEMA), process, f"{base}/_checkpoint")
    stored = read_epochs(spark, f"{base}/points", "file_name string, line_no bigint, x1 double, x2 double, label int")
    return stored.drop("epoch").dropDuplicates(["file_name", "line_no"])


def stream_score_point_lines(spark: SparkSession, data_dir: str, model_id: int | None = None,
                             lo: float = -0.9, hi: float = 0.999, folder: str | None = None) -> DataFrame:
    """file_name, line_no, x1, x2, label, probability, prediction of every delivered valid line.

    Each line is parsed, clamped into [lo, hi] and scored on its own, so the
    stream keeps no state.  It appends to a Parquet table through Spark's file
    sink, which shows each micro-batch exactly once, however often a run stops.
    """
    models = M.read_models(spark, table_path(data_dir, "models"))
    if model_id is None:
        model_id = M.first_valid_model_id(models, polynomial=True)
    model = M.fetch_model(models, model_id, polynomial=True)
    base = folder or work_path(spark, "stream_point_scores")
    lines = points.parse_lines(read_stream(spark, data_dir, "point_lines", POINT_SCHEMA)).where("reason IS NULL")
    clamped = clip_columns(lines.select("file_name", "line_no", "x1", "x2", "label"), ["x1", "x2"], lo, hi)
    scored = clamped.withColumn("z", polynomial_scores(model, F.col("x1"), F.col("x2"))).select(
        "file_name", "line_no", "x1", "x2", "label", sigmoid(F.col("z")).alias("probability"),
        logistic_prediction(F.col("z")).alias("prediction"))
    scored.writeStream.format("parquet").option("path", f"{base}/scores").option(
        "checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(scored.schema).parquet(f"{base}/scores")


# ---------------------------------------------------------------- pet measurements

_FIELDS = {"clinic_id": "bigint", "species_code": "int", "x1": "double", "x2": "double"}


def _current(delivered: DataFrame, fields: list[str]) -> DataFrame:
    """The row with the latest loaded_at of each measurement."""
    # Every column is fixed-width, so this stays a hash aggregate (no sort of the state).
    return delivered.groupBy("measure_id").agg(*[F.max_by(c, "loaded_at").alias(c) for c in fields])


def _sum_changes(spark: SparkSession, data_dir: str, base: str, schema: str, fields: list[str], changes) -> DataFrame:
    """Run the measurement stream; returns what each of its micro-batches changed in the counts.

    ``changes(before, after)`` gets the current rows of the measurements in a
    batch, without and with the batch, and returns rows of ``schema`` to add up.
    Only the ``fields`` that it needs are stored and moved.  Earlier deliveries are read only from the id ranges that the batch touches.
    """
    delivered = ", ".join(["measure_id bigint, loaded_at timestamp", *(f"{c} {_FIELDS[c]}" for c in fields), "id_range int"])

    def process(batch: DataFrame, epoch: int) -> None:
        coded = batch.select(
            "measure_id", "loaded_at", "clinic_id", pets.species_code(F.col("species")).alias("species_code"),
            F.col("whisker_length").alias("x1"), F.col("ear_flappiness_index").alias("x2"), pets.id_range().alias("id_range"))
        write_epoch(coded.select("measure_id", "loaded_at", *fields, "id_range"), f"{base}/delivered", epoch, "id_range")
        stored = read_epochs(spark, f"{base}/delivered", delivered)
        fresh = stored.where(F.col("epoch") == epoch)
        touched = [r[0] for r in fresh.select("id_range").distinct().collect()]  # at most pets.ID_RANGES numbers
        fresh, earlier = (rows.select("measure_id", "loaded_at", *fields) for rows in (
            fresh, stored.where((F.col("epoch") < epoch) & F.col("id_range").isin(touched))))
        earlier = earlier.join(fresh.select("measure_id"), "measure_id", "left_semi").persist()
        write_epoch(changes(_current(earlier, fields), _current(earlier.unionByName(fresh), fields)), f"{base}/changes", epoch)
        earlier.unpersist()

    run_to_end(read_stream(spark, data_dir, "pet_measurements", PET_SCHEMA), process, f"{base}/_checkpoint")
    return read_epochs(spark, f"{base}/changes", schema)


def stream_score_measurements(spark: SparkSession, data_dir: str, model_id: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """measure_id, probability, prediction for each measurement's latest row with finite features.

    Each micro-batch scores and stores its own rows.  A later correction takes
    the place of a prediction, and removes it if a feature is no longer finite.
    """
    models = M.read_models(spark, f"{data_dir}/models.parquet")
    model = M.fetch_model(models, model_id if model_id is not None else M.first_valid_model_id(models))
    base = folder or work_path(spark, "stream_scores")

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("measure_id", "loaded_at", F.col("whisker_length").alias("x1"),
                            F.col("ear_flappiness_index").alias("x2"))
        z = F.when(pets.features_finite(), linear_score(model))
        write_epoch(rows.select("measure_id", "loaded_at", sigmoid(z).alias("probability"),
                                F.when(z.isNotNull(), logistic_prediction(z)).alias("prediction")),
                    f"{base}/predictions", epoch)

    run_to_end(read_stream(spark, data_dir, "pet_measurements", PET_SCHEMA), process, f"{base}/_checkpoint")
    stored = read_epochs(spark, f"{base}/predictions",
                         "measure_id bigint, loaded_at timestamp, probability double, prediction int")
    return stored.groupBy("measure_id").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in ["probability", "prediction"]]).where("probability IS NOT NULL")


def stream_label_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """clinic_id, label, rows over current measurements (label null unless dog or cat).

    Each micro-batch adds its changes to the counts: plus one for a new row,
    minus one for the row that it replaces.
    """
    label = F.when(F.col("species_code").isin(0, 1), F.col("species_code")).alias("label")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("clinic_id", "label").agg(F.sum("rows").alias("rows")).filter("rows <> 0")

    def changes(before: DataFrame, after: DataFrame) -> DataFrame:
        return summed(after.select("clinic_id", label, F.lit(1).alias("rows")).unionByName(
            before.select("clinic_id", label, F.lit(-1).alias("rows"))))

    return summed(_sum_changes(spark, data_dir, folder or work_path(spark, "stream_label_counts"),
                               "clinic_id bigint, label int, rows bigint", ["clinic_id", "species_code"], changes))


def stream_error_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """model_id, errors, n_rows of every valid random-search model over current usable rows.

    Each micro-batch scores only its own rows and those that they replace.
    """
    models = M.valid_linear_models(M.read_models(spark, f"{data_dir}/models.parquet")).filter(
        F.col("family") == "random_search").select("model_id", "intercept", "weights").dropDuplicates(["model_id"])

    def usable(rows: DataFrame, sign: int) -> DataFrame:
        found = pets.usable_rows(rows.select("*", F.lit(None).alias("clinic_id"), F.lit(None).alias("measured_at")))
        return found.withColumn("sign", F.lit(sign))

    def changes(before: DataFrame, after: DataFrame) -> DataFrame:
        counts = error_counts(usable(after, 1).unionByName(usable(before, -1)), models, group_col="sign")
        return counts.groupBy("model_id").agg(
            *[F.sum(F.col("grp") * F.col(c)).alias(c) for c in ["errors", "n_rows"]])

    stored = _sum_changes(spark, data_dir, folder or work_path(spark, "stream_error_counts"),
                          "model_id bigint, errors bigint, n_rows bigint", ["species_code", "x1", "x2"], changes)
    totals = stored.groupBy("model_id").agg(*[F.sum(c).alias(c) for c in ["errors", "n_rows"]])
    return models.select("model_id").join(totals, "model_id", "left").fillna(0, ["errors", "n_rows"])


def stream_daily_clinic_counts(spark: SparkSession, data_dir: str, lateness_days: int = 31,
                               folder: str | None = None) -> DataFrame:
    """clinic_id, day, rows, closed: labelled measurements per clinic and measurement day.

    Each measure_id counts once.  A day is closed once the watermark (latest
    measurement time seen, minus ``lateness_days``) has passed its end; closed days
    no longer change and their state is dropped.  Each micro-batch stores the
    counts that it changed; the latest count of a clinic and day holds.
    """
    base = folder or work_path(spark, "stream_daily_counts")
    stream = read_stream(spark, data_dir, "pet_measurements", PET_SCHEMA)
    labelled = (stream.withWatermark("measured_at", f"{lateness_days} days")
                .dropDuplicatesWithinWatermark(["measure_id"])
                .filter(pets.species_code(F.col("species")).isin(0, 1)))
    counts = labelled.groupBy(F.window("measured_at", "1 day").alias("w"), "clinic_id").agg(
        F.count(F.lit(1)).alias("rows"))

    def process(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.select("clinic_id", F.to_date("w.start").alias("day"), "rows"), f"{base}/days", epoch)

    run_to_end(counts, process, f"{base}/_checkpoint", "update")
    stored = read_epochs(spark, f"{base}/days", "clinic_id bigint, day date, rows bigint")
    newest = stored.agg(F.max("day")).first()[0]
    return stored.groupBy("clinic_id", "day").agg(F.max_by("rows", "epoch").alias("rows")).withColumn(
        "closed", F.col("day") < F.date_sub(F.lit(newest), lateness_days))


# ---------------------------------------------------------------- employees

def stream_one_hot_employees(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """employee_id, source_column, category, feature, position against a vocabulary fixed in advance.

    Records with a value missing from the vocabulary go to a quarantine table.
    """
    base = folder or work_path(spark, "stream_one_hot")
    employees = spark.read.parquet(f"{data_dir}/employees.parquet")
    cols = onehot.string_columns(employees)
    # Fitted by the first run only: positions must agree with rows that are already written.
    fitted = onehot.fit_vocabulary(employees, cols, "employee_id")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in fitted.dtypes)
    stored = read_if_present(spark, f"{base}/vocabulary", schema)
    if stored is None or stored.isEmpty():
        fitted.write.mode("append").parquet(f"{base}/vocabulary")
    vocab = spark.read.schema(schema).parquet(f"{base}/vocabulary").select(
        F.col("source_column").alias("v_column"), F.col("category").alias("v_category"), "position", "feature")
    vocab_side = onehot.small_enough(vocab)

    def process(batch: DataFrame, epoch: int) -> None:
        cells = onehot.long_categories(batch, cols, "employee_id")
        cond = (F.col("source_column") == F.col("v_column")) & F.col("category").eqNullSafe(F.col("v_category"))
        joined = cells.join(vocab_side, cond, "left").persist()
        unknown = joined.filter(F.col("position").isNull()).select("employee_id", "source_column", "category")
        good = joined.join(unknown.select("employee_id").distinct(), "employee_id", "left_anti").select(
            "employee_id", "source_column", "category", "feature", F.col("position").cast("int"))
        write_epoch(good, f"{base}/encoded", epoch)
        write_epoch(unknown, f"{base}/quarantine", epoch)
        joined.unpersist()

    run_to_end(read_stream(spark, data_dir, "employees", EMPLOYEE_SCHEMA), process, f"{base}/_checkpoint")
    stored = read_epochs(spark, f"{base}/encoded",
                         "employee_id bigint, source_column string, category string, feature string, position int")
    # A record delivered again is taken as it came first.
    cell = F.struct("category", "feature", "position")
    return stored.groupBy("employee_id", "source_column").agg(F.min_by(cell, "epoch").alias("cell")).select(
        "employee_id", "source_column", "cell.*")
