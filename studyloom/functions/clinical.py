"""Record-level clinical derivations: identifiers, visits, age groups, flags and doses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.conventions import (
    AGE_BANDS,
    SCREEN_FAILURE_ARM_CODE,
    VISIT_SCHEDULE,
    AgeBand,
)
from studyloom.functions.columns import ColumnOrName, as_column, assign_category, recode


def subject_id(study: ColumnOrName, patient: ColumnOrName) -> Column:
    """Concatenate the study's trailing digits (or full name), a hyphen and the patient number.

    Return null if either input is null.
    """
    study_number = F.regexp_substr(study, F.lit(r"(?<!\d)\d+\z"))
    return F.concat(F.coalesce(study_number, study), F.lit("-"), patient)


def visit_number(
    visit: ColumnOrName, schedule: Mapping[str, float] = VISIT_SCHEDULE
) -> Column:
    """Return the visit number, or null for an unscheduled visit."""
    return recode(visit, schedule).cast("double")


def _is_within_upper_bound(age: ColumnOrName, band: AgeBand) -> Column:
    age = as_column(age)
    if band.upper is None:
        return age <= float("inf")
    return age <= band.upper if band.upper_included else age < band.upper


def age_band(age: ColumnOrName, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Return the age band's label, or null if the age is missing."""
    return assign_category(
        (_is_within_upper_bound(age, band), band.label) for band in bands
    )


def age_band_code(age: ColumnOrName, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Return the age band's numeric code, or null if the age is missing."""
    return assign_category(
        (_is_within_upper_bound(age, band), float(band.code)) for band in bands
    )


def population_flag(condition: Column) -> Column:
    """Convert a boolean condition to a ``Y``/``N`` flag, preserving nulls."""
    return F.when(condition, "Y").when(~condition, "N")


def is_flagged(flag: ColumnOrName) -> Column:
    """Check whether a flag is exactly ``Y``."""
    return as_column(flag) == "Y"


def is_intent_to_treat(
    arm: ColumnOrName = "arm",
    arm_code: ColumnOrName = "armcd",
    excluded_code: str = SCREEN_FAILURE_ARM_CODE,
) -> Column:
    """Check whether the subject was assigned to an arm. Return null for an arm with a null code."""
    arm = as_column(arm)
    return arm.isNotNull() & (arm != "") & (as_column(arm_code) != excluded_code)


def is_valid_dose(
    dose: ColumnOrName = "exdose", treatment: ColumnOrName = "extrt"
) -> Column:
    """Check whether treatment was administered: a positive dose, or a zero dose of placebo."""
    dose = as_column(dose)
    return (dose > 0) | ((dose == 0) & as_column(treatment).rlike("(?i)placebo"))


def has_result(
    numeric: ColumnOrName = "vsstresn", text: ColumnOrName = "vsstresc"
) -> Column:
    """Check whether a vital sign has a result. Even ``NOT DONE`` is evidence of subject contact."""
    return as_column(numeric).isNotNull() | as_column(text).isNotNull()
