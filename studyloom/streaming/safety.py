"""Live safety monitoring: incidence, amended severity counts, alerts and cohort answers."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import KEYWORD_RULES, KeywordRule
from studyloom.functions.columns import is_non_missing
from studyloom.jobs.event_store import EventStore
from studyloom.operators.counting import attach_proportion
from studyloom.operators.joins import estimate_size_bytes
from studyloom.plans.amendments import build_initial_records
from studyloom.plans.cohorts import (
    FILTER_KEYS,
    get_cohort_members,
    count_cohort_members,
    list_reachable_filters,
)
from studyloom.plans.exposure import find_serious_events_on_dose
from studyloom.plans.populations import (
    get_safety_population,
    teae_records,
    filter_teaes_with_subject,
)
from studyloom.plans.routing import ROUTE_COLUMNS, route_questions
from studyloom.sources.folders import Folder
from studyloom.sources.scratch import checkpoint_dataframe
from studyloom.sources.stored import KeyedTable, StoredTable
from studyloom.streaming.deduplication import deduplicate_stream
from studyloom.streaming.live_join import LiveJoin
from studyloom.streaming.live_table import (
    LiveTable,
    append_stream,
    for_each_batch,
    upsert_stream,
)


def live_teae_incidence(
    adae: DataFrame, subjects: DataFrame, folder: Folder
) -> LiveTable:
    """Maintain exact subject counts and proportions per reported arm, organ class and term."""
    group_cols = ["actarm", "aesoc", "aeterm"]
    first_received = F.min("received_at").alias("first_received")
    subject_teaes_df = deduplicate_stream(
        filter_teaes_with_subject(adae), [*group_cols, "usubjid"], first_received
    )

    def count_new_subjects(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_cols).agg(
            F.count_if("is_new").alias("n_subjects"),
            F.min("first_received").alias("first_received"),
        )

    def add_proportions(counts_df: DataFrame) -> DataFrame:
        return attach_proportion(
            counts_df, get_safety_population(subjects), ["actarm"]
        ).select(*group_cols, "n_subjects", "denom", "proportion", "first_received")

    table = KeyedTable(
        folder, keys=group_cols, totals={"n_subjects": F.sum, "first_received": F.min}
    )
    return upsert_stream(subject_teaes_df, table, count_new_subjects).shown_as(
        add_proportions
    )


def _count_by_severity(records_df: DataFrame) -> DataFrame:
    """Sum the ``weight`` of non-deleted, graded TEAE records per arm and severity."""
    graded_df = teae_records(records_df).filter(
        ~F.col("is_deleted") & F.isnotnull("aesev")
    )
    is_amended = F.isnotnull("amendment_id").cast("int")
    return graded_df.groupBy("actarm", "aesev").agg(
        F.sum("weight").alias("n_events"),
        F.sum(F.col("weight") * is_amended).alias("n_amended"),
    )


def live_amended_severity(
    amendments: DataFrame, adae: DataFrame, folder: Folder
) -> LiveTable:
    """Maintain TEAE counts per arm and severity, applying streamed amendments to ``adae``.

    Each change adds its new record to the counts and retracts the one it replaces. If the files of
    ``adae`` have changed in name or size since the last start, its new events are also ingested.
    """
    event_store = EventStore(folder / "events")
    counts_table = KeyedTable(
        folder / "counts",
        ["actarm", "aesev"],
        totals={"n_events": F.sum, "n_amended": F.sum},
    )
    file_metadata = sorted(adae.inputFiles()), estimate_size_bytes(adae)
    source_fingerprint = hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def merge_changes(changes_df: DataFrame, **notes: str | int) -> None:
        # Commit the counts first: after the event merge, the replaced records are no longer visible.
        if not notes.items() <= counts_table.notes().items():
            additions_df = changes_df.drop("old").withColumn("weight", F.lit(1))
            retractions_df = changes_df.select("old.*", F.lit(-1).alias("weight"))
            deltas_df = additions_df.unionByName(
                retractions_df, allowMissingColumns=True
            )
            counts_table.merge(_count_by_severity(deltas_df), **notes)
        event_store.table.merge(changes_df.drop("old"), **notes)

    def ingest_source_events() -> None:
        if event_store.table.notes().get("originals") != source_fingerprint:
            merge_changes(
                event_store.original_changes(adae), originals=source_fingerprint
            )

    def is_partially_committed() -> bool:
        return counts_table.notes().get("batch_id") != event_store.table.notes().get(
            "batch_id"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        was_interrupted = is_partially_committed()
        merge_changes(
            checkpoint_dataframe(event_store.changes(batch_df)), batch_id=batch_id
        )
        if was_interrupted:
            ingest_source_events()

    if not counts_table.exists():
        initial_df = event_store.table.replace(
            build_initial_records(adae), originals=source_fingerprint
        )
        counts_table.replace(
            _count_by_severity(initial_df.withColumn("weight", F.lit(1)))
        )
    elif (
        not is_partially_committed()
    ):  # An interrupted batch must retry against unchanged events.
        ingest_source_events()
    writer = for_each_batch(amendments, event_store.table, process_batch)
    return LiveTable(
        folder.spark, writer, lambda: counts_table.read().filter(F.col("n_events") > 0)
    )


def live_serious_event_alerts(
    adae: DataFrame, ex: DataFrame, folder: Folder
) -> LiveTable:
    """Emit one alert per serious event within a dosing period, regardless of arrival order."""
    return LiveJoin.of(append_stream(find_serious_events_on_dose(adae, ex), folder))


def live_answers(
    questions: DataFrame,
    adae: DataFrame,
    folder: Folder,
    rules: Sequence[KeywordRule] = KEYWORD_RULES,
) -> LiveTable:
    """Answer each incoming question with its filter and cohort size in the static ``adae`` table.

    The rules produce only a few filters. Their counts are precomputed, so no batch scans events.
    """
    members_df = get_cohort_members(
        adae.filter(is_non_missing("usubjid")), list_reachable_filters(rules)
    )
    sizes_df = StoredTable(folder / "cohort_sizes").replace(
        count_cohort_members(members_df)
    )
    answers_df = route_questions(questions, rules).join(
        F.broadcast(sizes_df), list(FILTER_KEYS), "left"
    )
    n_subjects = F.coalesce("n_subjects", F.lit(0)).alias("n_subjects")
    return append_stream(
        answers_df.select("question_id", *ROUTE_COLUMNS, n_subjects), folder
    )
