"""Bulk-load jobs: outcomes and summaries of a response log, and delivery of actions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import bulk as B
from recordfold.plans.migration import load_readings
from recordfold.session import new_work_dir
from recordfold.sinks.bulk import bulk_load, stage_requests
from recordfold.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bulk_responses")


def bulk_action_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final outcome of every bulk-load action after its retries."""
    return B.bulk_action_outcomes(responses(spark, folder))


def bulk_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Responses counted by target index, attempt and status."""
    return B.status_summary(responses(spark, folder))


def bulk_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and successes per minute of the load."""
    return B.throughput_per_minute(responses(spark, folder))


def bulk_error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses by error type, with the actions each touched and ended."""
    return B.error_reasons(responses(spark, folder))


def bulk_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids assigned to more than one action."""
    return B.duplicate_doc_ids(responses(spark, folder))


def bulk_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter list: actions that never succeeded, with their final error."""
    return B.bulk_failures(responses(spark, folder))


def stage_bulk_load(spark: SparkSession, folder: str, send: Callable | None = None) -> DataFrame:
    """Deliver the first migration's table and return each action with its status.

    Chunks of 100 go to ``send``. Without it they are staged as bulk request files
    below the shared checkpoint folder, and their status is null. Statuses are written once and read back, so
    inspecting them does not send again.
    """
    work, actions = new_work_dir(spark, "bulk-load"), load_readings(spark, folder)
    statuses = bulk_load(actions, send) if send else stage_requests(actions, f"{work}/requests")
    statuses.write.parquet(f"{work}/statuses")
    return spark.read.parquet(f"{work}/statuses")


def resend_until_settled(
    spark: SparkSession, folder: str, send: Callable | None = None, actions: DataFrame | None = None
) -> DataFrame:
    """Resend unsettled actions in rounds until each is created or finally rejected.

    An action is unsettled while its latest response is a throttle, an outage or a
    failed delivery. Each round sends only what the last one left unsettled and stores
    the outcomes. There is no limit on rounds: ``send`` should wait while the target
    is busy, and may stop the job by ending the process.

    ``actions`` has the documents to send: ``action_no``, ``target_index``, ``source``
    and optionally ``doc_id``. Without it the log's own fields stand in for them.
    Returns each action that needed resending with its final outcome. An action is not settled
    if it has no document, or if there is no ``send``: it is then only staged in a request file.
    """
    log = responses(spark, folder).select("action_no", "attempt", "index_name", "doc_id", "status")
    todo = B.pending_after(log).select("action_no", "attempts", F.col("index_name").alias("target_index"))
    if actions is None:
        todo = todo.withColumn("source", F.to_json(F.struct("action_no", F.col("target_index").alias("index_name"))))
    else:
        todo = todo.withColumnRenamed("target_index", "logged_index").join(actions, "action_no", "left")
        todo = todo.withColumn("target_index", F.coalesce("target_index", "logged_index")).drop("logged_index")
    work, number = new_work_dir(spark, "resend"), 0
    unsent = todo.where("source IS NULL").withColumn("status", F.lit(None).cast("int"))
    todo = todo.where("source IS NOT NULL")
    if send is None:
        done = [stage_requests(todo, f"{work}/requests"), unsent]
    else:
        done = [unsent]
    while send:
        todo = todo.withColumn("attempts", (F.col("attempts") + 1).cast("int"))
        path = f"{work}/round={number}"
        bulk_load(todo, send).write.parquet(path)
        sent = spark.read.parquet(path)
        unsettled = F.col("status").isin(0, *B.THROTTLED)
        done.append(sent.where(~unsettled))
        todo = sent.where(unsettled).select(*todo.columns)
        if todo.isEmpty():
            break
        number += 1
    final = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), done)
    return final.select(
        "action_no", "attempts", F.col("target_index").alias("index_name"), "status", "doc_id",
        B.succeeded(F.col("status")).alias("succeeded"), F.col("status").isNotNull().alias("settled"),
    )


# DuckDB statements of the response-log reports, over a view named bulk_responses.
_LAST_RESPONSES = """
WITH r AS (SELECT DISTINCT * FROM bulk_responses),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY action_no ORDER BY attempt DESC) = 1)
"""

BULK_ACTION_OUTCOMES_SQL = _LAST_RESPONSES + """
SELECT action_no, attempt AS attempts, index_name, status, doc_id,
       status BETWEEN 200 AND 299 AS succeeded, attempt > 1 AS retried
FROM last
"""

BULK_FAILURES_SQL = _LAST_RESPONSES + """
SELECT action_no, attempt AS attempts, index_name, status, error_type, error_reason
FROM last WHERE NOT (status BETWEEN 200 AND 299)
"""

BULK_STATUS_SUMMARY_SQL = """
SELECT index_name, attempt, status, count(*) AS n_responses
FROM (SELECT DISTINCT * FROM bulk_responses) GROUP BY index_name, attempt, status
"""

BULK_THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', responded_at) AS minute, count(*) AS n_responses,
       count_if(status BETWEEN 200 AND 299) AS n_created, count_if(status IN (429, 503)) AS n_throttled
FROM (SELECT DISTINCT * FROM bulk_responses) GROUP BY 1
"""

BULK_ERROR_REASONS_SQL = _LAST_RESPONSES + """,
f AS (SELECT * FROM r WHERE NOT (status BETWEEN 200 AND 299)),
fin AS (SELECT error_type, count(*) AS n FROM last WHERE NOT (status BETWEEN 200 AND 299) GROUP BY error_type)
SELECT f.error_type, count(*) AS n_responses, count(DISTINCT f.action_no) AS n_actions,
       coalesce(any_value(fin.n), 0) AS n_final
FROM f LEFT JOIN fin ON f.error_type IS NOT DISTINCT FROM fin.error_type
GROUP BY f.error_type
"""

BULK_DUPLICATE_IDS_SQL = """
SELECT doc_id, count(*) AS n_actions, list_sort(list(action_no)) AS action_nos
FROM (SELECT DISTINCT doc_id, action_no FROM bulk_responses WHERE doc_id IS NOT NULL)
GROUP BY doc_id HAVING count(*) >= 2
"""
