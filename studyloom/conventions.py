"""Study conventions: default values for all study-specific parameters."""

from typing import NamedTuple


class AgeBand(NamedTuple):
    """Ages above the previous band and up to ``upper``, which is None for the last band."""

    label: str
    code: float
    upper: float | None
    upper_included: bool = True


class CohortFilter(NamedTuple):
    """A case-insensitive equality filter on an adverse-event column."""

    target_column: str
    filter_value: str


class KeywordRule(NamedTuple):
    """A rule that routes questions containing the keyword to a filter."""

    keyword: str
    target_column: str
    filter_value: str


# Missing-value sentinel used by source systems and CSV files.
MISSING_TEXT = "NA"

PLACEBO_ARM = "Placebo"
LOW_DOSE_ARM = "Low Dose"
HIGH_DOSE_ARM = "High Dose"
SCREEN_FAILURE_ARM = "Screen Failure"
SCREEN_FAILURE_ARM_CODE = "Scrnfail"

# Standard disposition terms that get special handling in reports.
RANDOMIZED = "RANDOMIZED"
DEATH = "DEATH"
ADVERSE_EVENT_DISCONTINUATION = "ADVERSE EVENT"

# Adverse-event severity levels in ascending order.
SEVERITY_LEVELS = ("MILD", "MODERATE", "SEVERE")

# Disposition category of each form.
DISPOSITION_EVENT = "DISPOSITION EVENT"
FORM_CATEGORIES = {"DISC1": DISPOSITION_EVENT}

# Visit number of each scheduled visit.
VISIT_SCHEDULE = {
    "Baseline": 1,
    "Week 4": 4,
    "Week 8": 8,
    "Week 12": 12,
    "Week 16": 16,
    "Week 20": 20,
    "Week 24": 24,
    "Week 26": 26,
}

# Age groups of the subject-level table, youngest first.
AGE_BANDS = (
    AgeBand("<18", 1, upper=18, upper_included=False),
    AgeBand("18 - 50", 2, upper=50),
    AgeBand(">50", 3, upper=None),
)

# Adverse-event columns that a cohort filter may target.
FILTER_COLUMNS = ("AESEV", "AESOC", "AETERM")

# Routing keywords in order of priority: severities, then organ classes, then terms.
KEYWORD_RULES = (
    KeywordRule("mild", "AESEV", "MILD"),
    KeywordRule("moderate", "AESEV", "MODERATE"),
    KeywordRule("severe", "AESEV", "SEVERE"),
    KeywordRule("severity", "AESEV", "MODERATE"),
    KeywordRule("intense", "AESEV", "MODERATE"),
    KeywordRule("intensity", "AESEV", "MODERATE"),
    KeywordRule("cardiac", "AESOC", "CARDIAC DISORDERS"),
    KeywordRule("heart", "AESOC", "CARDIAC DISORDERS"),
    KeywordRule("skin", "AESOC", "SKIN AND SUBCUTANEOUS TISSUE DISORDERS"),
    KeywordRule("derma", "AESOC", "SKIN AND SUBCUTANEOUS TISSUE DISORDERS"),
    KeywordRule("nervous", "AESOC", "NERVOUS SYSTEM DISORDERS"),
    KeywordRule("neuro", "AESOC", "NERVOUS SYSTEM DISORDERS"),
    KeywordRule("gastro", "AESOC", "GASTROINTESTINAL DISORDERS"),
    KeywordRule("stomach", "AESOC", "GASTROINTESTINAL DISORDERS"),
    KeywordRule("gut", "AESOC", "GASTROINTESTINAL DISORDERS"),
    KeywordRule(
        "general", "AESOC", "GENERAL DISORDERS AND ADMINISTRATION SITE CONDITIONS"
    ),
    KeywordRule(
        "administration site",
        "AESOC",
        "GENERAL DISORDERS AND ADMINISTRATION SITE CONDITIONS",
    ),
    KeywordRule("headache", "AETERM", "HEADACHE"),
    KeywordRule("nausea", "AETERM", "NAUSEA"),
    KeywordRule("dizziness", "AETERM", "DIZZINESS"),
    KeywordRule("pruritus", "AETERM", "PRURITUS"),
    KeywordRule("erythema", "AETERM", "ERYTHEMA"),
    KeywordRule("diarrhoea", "AETERM", "DIARRHOEA"),
    KeywordRule("diarrhea", "AETERM", "DIARRHOEA"),
    KeywordRule("vomiting", "AETERM", "VOMITING"),
    KeywordRule("fatigue", "AETERM", "FATIGUE"),
    KeywordRule("rash", "AETERM", "RASH"),
)

# Default filter for questions that match no keyword.
FALLBACK_FILTER = CohortFilter("AESEV", "MODERATE")

# Cohorts listed for every data cut: one severity, one term and one organ class.
STANDING_COHORTS = (
    CohortFilter("AESEV", "MODERATE"),
    CohortFilter("AETERM", "DIZZINESS"),
    CohortFilter("AESOC", "CARDIAC DISORDERS"),
)
