"""Streaming jobs over files that land in a folder.

Every job reads a file stream with an explicit schema and checkpoints its
progress, so it goes on where it stopped when it is started again with the same
folders. Sinks tolerate replays: file sinks are exactly-once by their commit log,
and what ``foreachBatch`` writes carries its batch id. No watermark is set: late
rows must still count, as in the batch jobs these streams mirror.

Each stream runs with ``availableNow``: it processes the files present, then
stops; the ``*_result`` functions read the output back as a batch frame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import bulk as B
from recordfold.operators import live as L
from recordfold.operators.documents import copied_documents
from recordfold.operators.merge import merge_first_non_null, merge_incremental, merge_readings
from recordfold.operators.normalize import classify_lines, normalize_readings, rejected_lines
from recordfold.schemas import READING_COLUMNS, READING_KEYS, READING_VALUES
from recordfold.session import cut_lineage
from recordfold.sinks.bulk import bulk_actions, stage_requests
from recordfold.sources.tables import SCHEMAS


def file_stream(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of the rows of ``table``'s Parquet files arriving in ``folder``.

    ``pattern`` keeps only matching file names (for a folder shared by several
    tables); ``files_per_batch`` caps the files taken per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _reduce_batches(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str) -> None:
    """Append to each folder in ``outputs`` what its function makes of each micro-batch, with the batch id as ``_batch``.

    No state is kept between batches; readers combine their rows. A batch that is replayed after a
    stop appends equal rows under the same id again, which readers must count once.
    """
    # Readers find the columns even if no file ever arrives.
    for out, reduce in outputs.items():
        nothing = stream.sparkSession.createDataFrame([], reduce(stream).schema)
        nothing.withColumn("_batch", F.lit(0).cast("long")).write.mode("ignore").parquet(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        for out, reduce in outputs.items():
            reduce(batch).withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def merge_stream(lines: DataFrame, table_root: str, checkpoint: str, rejects: str | None = None) -> None:
    """Consolidate each micro-batch of dump lines and append its readings to ``table_root``.

    A batch costs work in proportion to its own size; ``current_table`` merges the batches.
    Within a batch, copies merge in arrival order, which is the same as taking its files one at
    a time in file-name order. Rejected lines are appended to ``rejects`` with their batch id.
    """

    def reduce(batch: DataFrame) -> DataFrame:
        return merge_readings(normalize_readings(batch))

    def quarantine(batch: DataFrame) -> DataFrame:
        return rejected_lines(classify_lines(batch))

    _reduce_batches(lines, {table_root: reduce} | ({rejects: quarantine} if rejects else {}), checkpoint)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per reading: as the first file that has it, by name, gives it over its own lines alone."""
    per_file = merge_first_non_null(
        normalize_readings(lines), ["file_name", *READING_KEYS], ["line_no"], READING_VALUES
    )
    row = F.min_by(F.struct("file_name", *READING_VALUES), "file_name")
    return per_file.groupBy(*READING_KEYS).agg(row.alias("of")).select("of.file_name", *READING_KEYS, *[f"of.{c}" for c in READING_VALUES])


def load_new_stream(lines: DataFrame, target: DataFrame, work: str, target_index: str) -> None:
    """Send each reading that ``target`` lacks when the first file with it arrives, and never again.

    What has been sent is kept below ``work`` with its batch id, which later batches read. A batch that is
    replayed after a stop sees only what earlier ones have sent, so it repeats the same actions with the same
    ids. Requests in chunks of 100 and rejected lines lie beside it.
    """
    spark, sent = lines.sparkSession, f"{work}/sent"
    columns = ["file_name", *READING_COLUMNS]
    nothing = first_arrivals(lines).select(*columns).schema
    spark.createDataFrame([], nothing).withColumn("_batch", F.lit(0).cast("long")).write.mode("ignore").parquet(sent)

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = cut_lineage(classify_lines(batch))
        earlier = spark.read.parquet(sent).where(F.col("_batch") < batch_id).select(*READING_KEYS)
        known = target.select(*READING_KEYS).union(earlier)
        new = first_arrivals(classified).join(known, READING_KEYS, "left_anti").withColumn("index_name", F.lit(target_index))
        new = cut_lineage(new.select(*columns))
        number = F.lit(batch_id).cast("long").alias("_batch")
        stage_requests(bulk_actions(new, target_index, id_cols=READING_KEYS), f"{work}/requests", mode="append")
        rejected_lines(classified).select("*", number).write.mode("append").parquet(f"{work}/rejects")
        new.select("*", number).write.mode("append").parquet(sent)

    _run(lines.writeStream.foreachBatch(load), f"{work}/checkpoint")


def loaded_readings(spark: SparkSession, work: str) -> DataFrame:
    """What ``load_new_stream`` has sent; a replayed batch's rows count once."""
    return spark.read.parquet(f"{work}/sent").drop("_batch").dropDuplicates(READING_KEYS)


def current_table(spark: SparkSession, table_root: str, base: DataFrame) -> DataFrame:
    """``base`` with the streamed batches applied in order: new keys added, nulls filled, nothing overwritten."""
    batches = merge_first_non_null(spark.read.parquet(table_root), order_by=["_batch"], values=READING_VALUES)
    return merge_incremental(base, batches).select(*READING_COLUMNS)


def _hourly_parts(live: DataFrame) -> DataFrame:
    """Sums and counts per room and UTC hour, from which means of several batches follow."""
    measures = [f(c).alias(f"{name}_{c}") for c in ("TEMP", "RH", "PPM") for name, f in (("sum", F.sum), ("n", F.count))]
    hour = F.date_trunc("hour", "utc").cast("timestamp_ntz").alias("hour_start")
    return L.valid_live(live).groupBy("number", hour).agg(
        F.count(F.lit(1)).alias("n_docs"), *measures, F.max("PPM").alias("ppm_max")
    )


def live_hourly_stream(live: DataFrame, out: str, checkpoint: str) -> None:
    """Keep hourly per-room statistics of a live-document stream; late documents still count."""
    _reduce_batches(live, {out: _hourly_parts}, checkpoint)


def live_hourly_result(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.parquet(out).dropDuplicates(["number", "hour_start", "_batch"])
    means = [F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(f"{c.lower()}_mean") for c in ("TEMP", "RH", "PPM")]
    return parts.groupBy("number", "hour_start").agg(
        F.sum("n_docs").alias("n_docs"), *means, F.max("ppm_max").alias("ppm_max")
    )


def _first_ids(live_utc: DataFrame) -> DataFrame:
    return live_utc.groupBy("number", "utc").agg(F.min("doc_id").alias("doc_id"))


def live_dedupe_stream(live: DataFrame, out: str, checkpoint: str) -> None:
    """One document per (room, instant) of a live stream: the smallest doc_id seen so far."""
    _reduce_batches(live, {out: lambda batch: _first_ids(L.valid_live(batch))}, checkpoint)


def live_dedupe_result(spark: SparkSession, out: str) -> DataFrame:
    return _first_ids(spark.read.parquet(out)).select("doc_id", "number", "utc")


def bulk_outcome_stream(responses: DataFrame, out: str, checkpoint: str) -> None:
    """Track each action's outcome as responses stream in: a later attempt replaces an earlier one."""
    _reduce_batches(responses, {out: B.action_outcomes}, checkpoint)


def bulk_outcome_result(spark: SparkSession, out: str) -> DataFrame:
    return B.bulk_action_outcomes(spark.read.parquet(out).withColumnRenamed("attempts", "attempt"))


def trip_copy_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Copy trip-log dump lines into documents as files arrive; the file sink commits each batch once."""
    _run(copied_documents(lines).writeStream.format("parquet").option("path", out), checkpoint)


def rejects_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Quarantine bad CO2 dump lines as files arrive, into the folder ``out``."""
    _run(rejected_lines(classify_lines(lines)).writeStream.format("parquet").option("path", out), checkpoint)
