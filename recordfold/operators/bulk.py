"""Bulk-load response logs: final outcome per action, failures and summaries.

Responses are keyed by ``(action_no, attempt)``; a response logged twice is
identical, so deduplicating on that key makes every count exact. Retries
raise ``attempt``; the response at an action's highest attempt is its
outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THROTTLED = (429, 503)


def succeeded(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each response once (identical repeats dropped)."""
    return responses.dropDuplicates(["action_no", "attempt"])


def action_outcomes(responses: DataFrame, extra=()) -> DataFrame:
    """One row per action: its highest attempt and the response at that attempt.

    No deduplication is needed: repeats of a response are identical, so the
    pick at the highest attempt is the same whichever copy wins.
    """
    fields = ["index_name", "status", "doc_id", *extra]
    last = F.max_by(F.struct(*[F.col(c) for c in fields]), F.col("attempt"))
    return responses.groupBy("action_no").agg(F.max("attempt").alias("attempts"), last.alias("_last")).select(
        "action_no", "attempts", *[F.col(f"_last.{c}").alias(c) for c in fields]
    )


def bulk_action_outcomes(responses: DataFrame) -> DataFrame:
    """Final outcome of every action after its retries."""
    return action_outcomes(responses).select(
        "action_no",
        "attempts",
        "index_name",
        "status",
        "doc_id",
        succeeded(F.col("status")).alias("succeeded"),
        (F.col("attempts") > 1).alias("retried"),
    )


def bulk_failures(responses: DataFrame) -> DataFrame:
    """Actions whose response at the highest attempt failed, with that error."""
    out = action_outcomes(responses, extra=("error_type", "error_reason"))
    return out.where(~succeeded(F.col("status"))).select(
        "action_no", "attempts", "index_name", "status", "error_type", "error_reason"
    )


def status_summary(responses: DataFrame) -> DataFrame:
    """Distinct responses counted by target index, attempt and status."""
    return (
        distinct_responses(responses)
        .groupBy("index_name", "attempt", "status")
        .agg(F.count(F.lit(1)).alias("n_responses"))
    )


def throughput_per_minute(responses: DataFrame) -> DataFrame:
    """Distinct responses, successes and throttles per minute of the load."""
    st = F.col("status")
    return (
        distinct_responses(responses)
        .groupBy(F.date_trunc("minute", "responded_at").cast("timestamp_ntz").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.count_if(succeeded(st)).alias("n_created"),
            F.count_if(st.isin(*THROTTLED)).alias("n_throttled"),
        )
    )


def error_reasons(responses: DataFrame) -> DataFrame:
    """Failed responses by error type: responses, distinct actions, and actions that ended with it."""
    failed = distinct_responses(responses).where(~succeeded(F.col("status")))
    per_type = failed.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("action_no").alias("n_actions"),
    )
    finals = (
        action_outcomes(responses, extra=("error_type",))
        .where(~succeeded(F.col("status")))
        .groupBy(F.col("error_type").alias("_final_type"))
        .agg(F.count(F.lit(1)).alias("n_final"))
    )
    joined = per_type.join(finals, per_type["error_type"].eqNullSafe(finals["_final_type"]), "left")
    return joined.select(
        "error_type", "n_responses", "n_actions", F.coalesce("n_final", F.lit(0)).cast("long").alias("n_final")
    )


def duplicate_doc_ids(responses: DataFrame) -> DataFrame:
    """Document ids the target assigned to two or more distinct actions."""
    pairs = responses.where(F.col("doc_id").isNotNull()).select("doc_id", "action_no").distinct()
    return (
        pairs.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_actions"), F.array_sort(F.collect_list("action_no")).alias("action_nos"))
        .where(F.col("n_actions") >= 2)
    )


def pending_after(responses: DataFrame) -> DataFrame:
    """Actions whose latest response was a throttle or an outage: the ones to send again."""
    return action_outcomes(responses).where(F.col("status").isin(*THROTTLED))


def settled_deliveries(actions: DataFrame, answers: DataFrame, keys: list[str]) -> DataFrame:
    """Each action with how its delivery ended, from a log of answers by ``keys`` and ``attempt``.

    Attempts count from 1. A throttle or outage leads to the next attempt; any other answer ends the
    delivery, and so does a missing one. Adds ``attempts``, ``outcome`` (``created``, ``rejected`` or
    ``pending``, if the last attempt has no answer), ``status``, ``doc_id``, ``error_type`` and
    ``error_reason``. Answers that are logged twice count once; those to other actions are ignored.
    """
    told = ["status", "doc_id", "error_type", "error_reason"]
    log = answers.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("attempt", *told))).alias("log"))
    # The first answer that isn't followed by another attempt, or the first gap in the log.
    ends = F.transform("log", lambda x, i: (x["attempt"] != i + 1) | ~x["status"].isin(*THROTTLED))
    place = F.array_position(ends, F.lit(True))
    attempts = F.coalesce(F.when(place > 0, place).otherwise(F.size("log") + 1), F.lit(1)).cast("int")
    joined = actions.join(log, keys, "left").withColumn("attempts", attempts)
    last = F.try_element_at("log", F.col("attempts"))
    joined = joined.withColumn("last", F.when(last["attempt"] == F.col("attempts"), last)).drop("log")
    outcome = F.when(F.col("last").isNull(), "pending").when(succeeded(F.col("last.status")), "created").otherwise("rejected")
    return joined.select(*actions.columns, "attempts", outcome.alias("outcome"), *[F.col(f"last.{c}").alias(c) for c in told])
