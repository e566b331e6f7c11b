"""Vital signs snapshot, partitioned by study and load year so studies refresh independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from studyloom.operators.joins import bloom_prefilter
from studyloom.plans.vitals import add_study_and_load_year
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import SCHEMAS, conform_columns
from studyloom.sources.stored import PartitionedTable

TABLE = "vs_snapshot"
SCHEMA = StructType(
    [
        *SCHEMAS["vs"],
        StructField("studyid", StringType()),
        StructField("load_year", IntegerType()),
    ]
)


def _get_snapshot_table(output: Folder) -> PartitionedTable:
    return PartitionedTable(output / TABLE, partition_by=["studyid", "load_year"])


def load(output: Folder) -> DataFrame:
    """Read the snapshot and validate it against its declared schema."""
    return conform_columns(_get_snapshot_table(output).read(), SCHEMA, TABLE)


def run(domains: Domains, output: Folder, study: str | None = None) -> DataFrame:
    """Publish the full snapshot, or overwrite only the given study's partition."""
    vs, dm = domains.load("vs", "dm")
    if study is None:
        _get_snapshot_table(output).replace(add_study_and_load_year(vs, dm))
    else:
        subjects = dm.filter(F.col("studyid") == study)
        prefiltered_vs = bloom_prefilter(vs, subjects, ["usubjid"])
        _get_snapshot_table(output).replace_partition(
            study, add_study_and_load_year(prefiltered_vs, subjects)
        )
    return load(output)
