"""Tests for the language model job, using fake models and synthetic responses and questions."""

import json
import time
import uuid
from collections import Counter
from itertools import count

import pytest

from studyloom.models.language_model import (
    LanguageModel,
    RequestPolicy,
    route_with_language_model,
)
from studyloom.sources.stored import KeyedTable
from tests.support import collect_sorted_rows, table


class ScriptedModel:
    """Fake model that simulates the failure named in each question and logs requests to disk."""

    def __init__(self, folder):
        self._folder = folder / "requests"
        self._folder.mkdir()

    def requests(self):
        return Counter(path.read_text() for path in self._folder.iterdir())

    def function(self):
        folder = self._folder

        def reply(instructions, question):
            is_first_attempt = question not in {
                path.read_text() for path in folder.iterdir()
            }
            (folder / uuid.uuid4().hex).write_text(question)
            if question == "always down" or (
                question == "down once" and is_first_attempt
            ):
                raise TimeoutError("no answer")
            column = "AEBODY" if question == "wrong column" else "AETERM"
            spec = json.dumps({"target_column": column, "filter_value": question})
            add_preamble = question == "chatty" and "not_json" not in instructions
            return f"Sure! {spec}" if add_preamble else spec

        return LanguageModel("scripted", reply)


def create_questions_df(spark, texts):
    return table(spark, "questions", [{"question": text} for text in texts])


def test_retries_failures_and_deduplicates_requests(spark, tmp_path, output):
    model = ScriptedModel(tmp_path)
    texts = ["fine", "fine", "down once", "chatty", "always down", "wrong column"]
    policy = RequestPolicy(first_retry_seconds=0, tasks=2)
    routed = route_with_language_model(
        create_questions_df(spark, texts), model.function(), output, policy
    )
    assert collect_sorted_rows(
        routed, "question_id", "status", "attempts", "filter_value"
    ) == [
        (1, "ok", 1, "FINE"),
        (2, "ok", 1, "FINE"),
        (3, "ok", 2, "DOWN ONCE"),
        (4, "ok", 2, "CHATTY"),
        (5, "request_failed", 3, None),
        (6, "unknown_column", 3, None),
    ]
    assert model.requests().total() == 1 + 2 + 2 + 3 + 3


def test_resumed_job_sends_only_pending_questions(spark, tmp_path, output):
    model = ScriptedModel(tmp_path)
    texts = [f"question {number}" for number in range(12)]
    policy = RequestPolicy(tasks=2, questions_per_commit=2)
    arguments = (create_questions_df(spark, texts), model.function(), output, policy)
    original_merge = KeyedTable.merge
    merge_counter = count()

    def fail_after_first_merge(*args, **kwargs):
        if next(merge_counter):
            raise OSError("power cut")
        original_merge(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(KeyedTable, "merge", fail_after_first_merge)
        route_with_language_model(*arguments)
    assert 0 < model.requests().total() < len(texts)

    assert collect_sorted_rows(route_with_language_model(*arguments), "status") == [
        ("ok",)
    ] * len(texts)
    assert model.requests() == Counter(texts)


def test_rerun_retries_timeouts_and_caches_responses_per_model(spark, output):
    def route(model_name, filter_value, delay=0):
        def reply(_instructions, _question):
            time.sleep(delay)
            return json.dumps({"target_column": "AETERM", "filter_value": filter_value})

        policy = RequestPolicy(
            max_attempts=2, first_retry_seconds=0, timeout_seconds=1, tasks=1
        )
        questions = create_questions_df(spark, ["any cough?"])
        model = LanguageModel(model_name, reply)
        routed = route_with_language_model(questions, model, output, policy)
        return collect_sorted_rows(routed, "status", "attempts", "filter_value")

    assert route("first", "late", delay=60) == [("request_failed", 2, None)]
    assert (
        route("first", "cough") == route("first", "never asked") == [("ok", 3, "COUGH")]
    )
    assert route("second", "cold") == [("ok", 1, "COLD")]
