"""Route a table of questions with a language model, validating and caching every reply.

The model is any function from instructions and a question to the reply text. It runs on the
executors, so it must be picklable. A ``BatchLanguageModel`` answers a whole DataFrame of requests
instead. Questions are deduplicated, sent once, and retried only after a failure.
"""

import hashlib
import math
import queue
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.filter_specs import filter_spec_json
from studyloom.operators.joins import lookup_join
from studyloom.plans.routing import validate_filter_specs
from studyloom.sources.folders import Folder
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.scratch import materialise_to_parquet
from studyloom.sources.stored import KeyedTable

INSTRUCTIONS = """\
Translate a question about a clinical trial's adverse events into one equality filter.
Filter on AESEV if it is about how bad events were (MILD, MODERATE or SEVERE), on AESOC if it is
about a whole organ class, and on AETERM if it is about one particular complaint.
Answer with nothing but a JSON object whose string members are "target_column" and
"filter_value", the value in capitals."""

_REPLY_SCHEMA = (
    "question string, attempts int, n_replies int, reply string, error string"
)


class LanguageModel(NamedTuple):
    """A per-request model. Replies are cached by ``name``, so change it when the model changes."""

    name: str
    reply: Callable[[str, str], str]


class BatchLanguageModel(NamedTuple):
    """A model that answers a DataFrame of requests at once, for instance from recorded replies.

    ``answer`` receives rows with ``question``, ``instructions`` and ``attempts`` (including the
    current attempt). It returns every row with two more string columns: ``reply``, and ``error``
    for failed requests. It must handle its own timeouts. Replies are cached by ``name``.
    """

    name: str
    answer: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RequestPolicy:
    """Retry, timeout and concurrency settings for model requests.

    At most ``tasks * requests_per_task`` requests are awaited at a time.
    """

    max_attempts: int = 3
    first_retry_seconds: float = 1.0
    timeout_seconds: float = 60.0
    # Defaults to one task per cluster core.
    tasks: int | None = None
    requests_per_task: int = 4
    # An interrupted run loses its uncommitted replies, at most about this many per task.
    questions_per_commit: int = 50_000


def route_with_language_model(
    questions: DataFrame,
    model: LanguageModel | BatchLanguageModel,
    folder: Folder,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Return each question's filter, the ``status`` of its last reply and the ``attempts`` made.

    Failed requests (``request_failed``) and invalid replies are retried with exponential backoff.
    Replies are cached in ``folder`` by model and instructions, so later calls send only pending
    questions. Only invalid replies count towards the attempt limit across calls, so an outage does
    not use up the next call's retries.
    """
    spark = questions.sparkSession
    normalised = questions.select(
        "question_id", F.coalesce("question", F.lit("")).alias("question")
    )
    distinct_questions = materialise_to_parquet(
        normalised.select("question").distinct(), "distinct-questions"
    )
    version = hashlib.sha256(f"{model.name}\n{INSTRUCTIONS}".encode()).hexdigest()[:16]
    replies = KeyedTable(folder / version, keys=["question"])
    n_tasks = policy.tasks or spark.sparkContext.defaultParallelism
    replies.create_if_absent(
        _validate_replies(create_literal_table(spark, [], _REPLY_SCHEMA)).schema
    )

    for retry in range(policy.max_attempts):
        pending = _get_pending_requests(
            distinct_questions, replies.read(), policy.max_attempts
        )
        n_commits = math.ceil(pending.count() / (policy.questions_per_commit * n_tasks))
        if n_commits == 0:
            break
        if retry:
            time.sleep(policy.first_retry_seconds * 2 ** (retry - 1))
        commit_bucket = F.pmod(F.hash("question"), F.lit(n_commits))
        staged = materialise_to_parquet(
            pending.withColumn("commit", commit_bucket), "open-questions", "commit"
        )
        for commit_index in range(n_commits):
            requests = staged.where(F.col("commit") == commit_index).repartition(
                n_tasks
            )
            replies.merge(
                _validate_replies(_query_model(requests, model, policy)),
                model=model.name,
            )

    return lookup_join(normalised, replies.read(), ["question"]).select(
        "question_id",
        "status",
        "attempts",
        "target_column",
        "filter_value",
        F.when(F.col("status") == "ok", filter_spec_json()).alias("spec_json"),
    )


def _get_pending_requests(
    questions: DataFrame, replies: DataFrame, max_attempts: int
) -> DataFrame:
    """Return the requests to send next, appending any rejection reason to the instructions."""
    n_replies = F.coalesce("n_replies", F.lit(0))
    rejection_feedback = F.when(
        F.isnull("error"),
        F.concat(F.lit("Your previous answer was rejected as: "), "status"),
    )
    return (
        questions.join(replies, "question", "left")
        .where(~F.col("status").eqNullSafe("ok") & (n_replies < max_attempts))
        .select(
            "question",
            (F.coalesce("attempts", F.lit(0)) + 1).alias("attempts"),
            n_replies.alias("n_replies"),
            F.concat_ws("\n", F.lit(INSTRUCTIONS), rejection_feedback).alias(
                "instructions"
            ),
        )
    )


def _query_model(
    requests: DataFrame,
    model: LanguageModel | BatchLanguageModel,
    policy: RequestPolicy,
) -> DataFrame:
    if not isinstance(model, BatchLanguageModel):
        return _query_model_per_row(requests, model, policy)
    n_replies = (F.col("n_replies") + F.isnull("error").cast("int")).alias("n_replies")
    return model.answer(requests).select(
        "question", "attempts", n_replies, "reply", "error"
    )


def _query_model_per_row(
    requests: DataFrame, model: LanguageModel, policy: RequestPolicy
) -> DataFrame:
    reply_fn = model.reply
    n_threads = policy.requests_per_task
    timeout = policy.timeout_seconds

    def send_request(instructions: str, question: str) -> tuple[str | None, str | None]:
        result_queue = queue.SimpleQueue()

        def call_model() -> None:
            try:
                result_queue.put((reply_fn(instructions, question), None))
            except Exception as exc:
                result_queue.put((None, repr(exc)))

        # The call cannot be interrupted, so use a daemon thread that can be abandoned on timeout.
        threading.Thread(target=call_model, daemon=True).start()
        try:
            return result_queue.get(timeout=timeout)
        except queue.Empty:
            return None, f"No reply within {timeout} seconds"

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(n_threads) as pool:
            for batch in batches:
                results = pool.map(
                    send_request, batch["instructions"], batch["question"]
                )
                replies = pd.DataFrame(
                    results, columns=["reply", "error"], index=batch.index
                )
                n_replies = batch["n_replies"] + replies["error"].isna()
                yield batch[["question", "attempts"]].assign(n_replies=n_replies).join(
                    replies
                )

    return requests.mapInPandas(process_batches, _REPLY_SCHEMA)


def _validate_replies(replies: DataFrame) -> DataFrame:
    status = F.when(F.isnull("error"), F.col("status")).otherwise("request_failed")
    return validate_filter_specs(replies, "reply").withColumn("status", status)
