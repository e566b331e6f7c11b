"""Small lookup tables defined in code, including the built-in disposition terminology."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyloom.sources.schemas import SCHEMAS

# CDISC codelist C66727 (reasons for study completion or discontinuation), in lookup order:
# term code, standard term, collected value, preferred term, synonym.
DISPOSITION_CODELIST_CODE = "C66727"
DISPOSITION_CODELIST = (
    ("C41331", "ADVERSE EVENT", "Adverse Event", "AE", "ADVERSE EVENT"),
    ("C25250", "COMPLETED", "Completed", "Completed", "COMPLETE"),
    ("C28554", "DEATH", "Dead", "Died", "Death"),
    ("C48226", "LACK OF EFFICACY", "Lack of Efficacy", None, None),
    ("C48227", "LOST TO FOLLOW-UP", "Lost to Follow-Up", None, None),
    ("C48250", "PHYSICIAN DECISION", "Physician Decision", None, None),
    ("C142185", "PROTOCOL VIOLATION", "Protocol Violation", "Violation", None),
    (
        "C49628",
        "SCREEN FAILURE",
        "Trial Screen Failure",
        "Failure to Meet Inclusion/Exclusion Criteria",
        None,
    ),
    (
        "C49632",
        "STUDY TERMINATED BY SPONSOR",
        "Study Terminated by Sponsor",
        None,
        None,
    ),
    (
        "C49634",
        "WITHDRAWAL BY SUBJECT",
        "Withdrawal by Subject",
        "Dropout",
        "Discontinued Participation",
    ),
)

# Maps collected values that are missing from the codelist to their standard terms.
MANUAL_DISPOSITION_TERMS = (
    ("Randomized", "RANDOMIZED"),
    ("Protocol Completed", "COMPLETED"),
    ("Screen Failure", "SCREEN FAILURE"),
    (
        "Sponsor Decision (Study or Patient Discontinued by the Sponsor)",
        "STUDY TERMINATED BY SPONSOR",
    ),
    ("Unable to Contact Patient (Lost to Follow-Up)", "LOST TO FOLLOW-UP"),
)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so the optimizer gets an accurate size estimate."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create an ordered lookup table with a 1-based row number in the schema's first column."""
    return create_literal_table(
        spark, ((row_number, *row) for row_number, row in enumerate(rows, 1)), schema
    )


def builtin_terminology(spark: SparkSession) -> dict[str, DataFrame]:
    """Return default ``study_ct`` and ``manual_map`` tables for studies without their own."""
    codelist = ((DISPOSITION_CODELIST_CODE, *entry) for entry in DISPOSITION_CODELIST)
    return {
        "study_ct": create_lookup_table(spark, codelist, SCHEMAS["study_ct"]),
        "manual_map": create_lookup_table(
            spark, MANUAL_DISPOSITION_TERMS, SCHEMAS["manual_map"]
        ),
    }
