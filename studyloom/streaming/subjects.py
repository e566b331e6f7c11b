"""Subject-level live tables: disposition, first dose and last-known-alive date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.clinical import subject_id
from studyloom.operators.terminology import build_dictionary
from studyloom.plans.disposition import (
    DS_COLUMNS,
    add_study_day,
    build_disposition_records,
    add_disposition_sequence,
)
from studyloom.plans.subject_level import last_known_alive, derive_treatment_start
from studyloom.sources.folders import Folder
from studyloom.sources.scratch import checkpoint_dataframe
from studyloom.sources.stored import KeyedTable
from studyloom.streaming.live_table import LiveTable, upsert_stream


def live_first_dose(ex: DataFrame, folder: Folder) -> LiveTable:
    """Maintain each subject's first valid dose, updating it whenever an earlier one arrives."""
    return upsert_stream(
        derive_treatment_start(ex), KeyedTable(folder, keys=["usubjid"])
    )


def live_last_known_alive(
    vs: DataFrame,
    adae: DataFrame,
    forms: DataFrame,
    ex: DataFrame,
    dm: DataFrame,
    codelist: DataFrame,
    manual_map: DataFrame,
    folder: Folder,
) -> LiveTable:
    """Maintain each subject's last-known-alive date and its source, from four streams."""
    ds = build_disposition_records(forms, build_dictionary(codelist, manual_map))
    last_alive_df = last_known_alive(vs, adae, ds, ex)

    def filter_known_subjects(batch_df: DataFrame) -> DataFrame:
        dated_df = batch_df.filter(F.isnotnull("lstavldt")).select(
            "usubjid", "lstavldt", "source"
        )
        return dated_df.join(dm, "usubjid", "semi")

    return upsert_stream(
        last_alive_df, KeyedTable(folder, keys=["usubjid"]), filter_known_subjects
    )


def live_disposition(
    forms: DataFrame,
    dm: DataFrame,
    codelist: DataFrame,
    manual_map: DataFrame,
    folder: Folder,
) -> LiveTable:
    """Maintain the disposition table, including each form's ``row_id``.

    A late-arriving form shifts the sequence numbers of its subject's later records. So ``dsseq``
    is recomputed for the subjects in each batch, and new or renumbered records are upserted.
    """
    table = KeyedTable(folder, keys=["row_id", "usubjid"], lookup_key="usubjid")
    dictionary = build_dictionary(codelist, manual_map)

    def build_unsequenced_records(forms_df: DataFrame) -> DataFrame:
        records_df = add_study_day(build_disposition_records(forms_df, dictionary), dm)
        return records_df.withColumn("dsseq", F.lit(None).cast("int")).select(
            "row_id", *DS_COLUMNS
        )

    def compute_upserts(batch_df: DataFrame) -> DataFrame:
        incoming_df = build_unsequenced_records(batch_df)
        existing_df = table.look_up(
            batch_df.select(subject_id("study", "patnum").alias("usubjid"))
        )
        records_df = checkpoint_dataframe(
            incoming_df.unionByName(existing_df).withColumnRenamed("dsseq", "old_dsseq")
        )
        sequence_changed = ~F.col("dsseq").eqNullSafe(F.col("old_dsseq"))
        return (
            add_disposition_sequence(records_df)
            .filter(sequence_changed)
            .select(*incoming_df.columns)
        )

    return upsert_stream(
        forms, table, compute_upserts, like=build_unsequenced_records(forms)
    )
