"""Safety analysis populations and treatment-emergent adverse event (TEAE) filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import SCREEN_FAILURE_ARM
from studyloom.functions.clinical import is_flagged
from studyloom.operators.counting import count_records_by
from studyloom.operators.joins import lookup_join
from studyloom.operators.skew import SkewedKeys


def get_safety_population(
    subjects: DataFrame, excluded_arm: str = SCREEN_FAILURE_ARM
) -> DataFrame:
    """Return subjects with a non-null actual arm, excluding screen failures."""
    return subjects.filter(F.col("actarm") != excluded_arm)


def teae_records(adae: DataFrame) -> DataFrame:
    """Return records the supplier flagged as treatment-emergent, with or without a subject ID."""
    return adae.filter(is_flagged("trtemfl"))


def filter_teaes_with_subject(adae: DataFrame) -> DataFrame:
    """Return treatment-emergent records with a non-null subject ID."""
    return teae_records(adae).filter(F.isnotnull("usubjid"))


def get_affected_subjects(
    adae: DataFrame,
    population: DataFrame,
    group_keys: Sequence[str],
    keep: Sequence[str] = ("actarm",),
) -> DataFrame:
    """Count TEAEs (``n_events``) by subject and ``group_keys`` for subjects in the population.

    ``keep`` lists the columns to join from the population, whose arm may differ from the event's.
    """
    events = filter_teaes_with_subject(adae)
    counts = count_records_by(events, ["usubjid", *group_keys], "n_events")
    subjects = population.select("usubjid", *keep)
    return lookup_join(
        counts, subjects, ["usubjid"], "inner", heavy=SkewedKeys(events, ["usubjid"])
    )


def flag_any_teae(subjects: DataFrame, adae: DataFrame) -> DataFrame:
    """Add a non-null ``had_teae`` flag, true for subjects with at least one TEAE."""
    affected_subjects = (
        filter_teaes_with_subject(adae)
        .select("usubjid")
        .distinct()
        .withColumn("had_teae", F.lit(True))
    )
    return subjects.join(affected_subjects, "usubjid", "left").fillna(
        {"had_teae": False}
    )
