"""Amendments to adverse event records.

An amendment updates, inserts or deletes one whole record. Delivery is at-least-once and may be
out of order, so amendments are applied by ``AMENDMENT_ORDER`` rather than arrival order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.columns import matching_labels
from studyloom.functions.dates import timestamp_ntz_lit
from studyloom.operators.joins import union_all
from studyloom.operators.ordering import get_last_records, add_sequence_number
from studyloom.plans.populations import filter_teaes_with_subject
from studyloom.sources.schemas import EVENT_COLUMNS
from studyloom.sources.scratch import checkpoint_dataframe

AMENDMENT_ORDER = ("amended_at", "amendment_id")


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each record."""
    return get_last_records(amendments, ["row_id"], AMENDMENT_ORDER)


def apply_amendments(adae: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the current state of the events after applying the amendments."""
    latest_amendments = get_latest_amendments(amendments)
    unchanged = adae.join(latest_amendments, "row_id", "anti")
    upserts = latest_amendments.filter(~F.col("is_deleted"))
    return union_all(df.select("row_id", *EVENT_COLUMNS) for df in (unchanged, upserts))


def build_initial_records(adae: DataFrame) -> DataFrame:
    """Convert events to the schema of the target table that amendments are merged into."""
    return adae.select(
        "row_id",
        *EVENT_COLUMNS,
        F.lit("original").alias("origin"),
        F.lit(None).cast("long").alias("amendment_id"),
        F.lit(None).cast("timestamp_ntz").alias("amended_at"),
        F.lit(False).alias("is_deleted"),
    )


def original_changes(target: DataFrame, adae: DataFrame) -> DataFrame:
    """Return rows to upsert into ``target`` from a newer ``adae``, with existing rows as ``old``.

    An amendment takes precedence over the original even if it arrived first, in which case the
    record is marked as updated.
    """
    non_key_columns = target.drop("row_id").columns
    existing = target.select("row_id", F.struct(*non_key_columns).alias("old"))
    originals = build_initial_records(adae).select(
        "row_id", F.struct(*non_key_columns).alias("original")
    )
    amended = F.col("old").withField("origin", F.lit("updated"))
    return (
        originals.join(existing, "row_id", "left")
        .withColumn("new", F.nvl2("old.amendment_id", amended, "original"))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select("row_id", "new.*", "old")
    )


def build_upserts(target: DataFrame, latest_amendments: DataFrame) -> DataFrame:
    """Return rows to upsert into ``target``, each with the row it replaces as the struct ``old``.

    Deleted records are kept as tombstones so that a late-arriving older amendment cannot restore
    them. Amendments that are not newer than the existing row are ignored.
    """
    existing = target.select(
        "row_id", F.struct(*target.drop("row_id").columns).alias("old")
    )
    old_sort_key = F.struct(
        *(F.col("old")[name].alias(name) for name in AMENDMENT_ORDER)
    )
    is_newer = F.isnull("old.amendment_id") | (
        F.struct(*AMENDMENT_ORDER) > old_sort_key
    )
    origin = F.when(F.col("old.origin") != "inserted", "updated").otherwise("inserted")
    return (
        latest_amendments.join(existing, "row_id", "left")
        .filter(is_newer)
        .withColumn("origin", origin)
        .select(*target.columns, "old")
    )


def event_version_history(adae: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build an audit trail of every record version, with its validity period and changed columns.

    Adjacent versions are linked by a self-join on the version number instead of a window, so even
    a record with very many amendments is distributed across tasks.
    """
    content = F.struct(*EVENT_COLUMNS).alias("content")
    originals = adae.select(
        "row_id",
        F.lit(False).alias("is_deleted"),
        F.col("received_at").alias("valid_from"),
        content,
    )
    corrections = amendments.distinct().select(
        "row_id",
        "amendment_id",
        "is_deleted",
        F.col("amended_at").alias("valid_from"),
        content,
    )
    amended_ids = amendments.select("row_id").distinct()
    amended_originals = originals.join(amended_ids, "row_id", "semi")
    unnumbered = checkpoint_dataframe(
        corrections.unionByName(amended_originals, allowMissingColumns=True)
    )
    version_order = [F.isnotnull("amendment_id"), "valid_from", "amendment_id"]
    versions = checkpoint_dataframe(
        add_sequence_number(unnumbered, ["row_id"], version_order, "version_no")
    )

    join_keys = ["row_id", "version_no"]

    def shift_versions(offset: int, column: str, alias: str) -> DataFrame:
        return versions.select("row_id", F.col("version_no") - offset, column).toDF(
            *join_keys, alias
        )

    linked = versions.join(
        shift_versions(-1, "content", "old"), join_keys, "left"
    ).join(shift_versions(1, "valid_from", "valid_to"), join_keys, "left")
    never_amended = originals.join(amended_ids, "row_id", "anti").withColumn(
        "version_no", F.lit(1)
    )
    old, new = F.col("old"), F.col("content")
    changed_columns = matching_labels(
        (old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(EVENT_COLUMNS)
    )
    return linked.unionByName(never_amended, allowMissingColumns=True).select(
        "row_id",
        F.col("version_no").cast("int"),
        "amendment_id",
        "is_deleted",
        "valid_from",
        "valid_to",
        "content.*",
        changed_columns.alias("changed_columns"),
    )


def compare_teae_counts_between_cuts(
    adae: DataFrame, amendments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare subject counts per term between the data known before ``cutoff`` and the final data."""
    interim = apply_amendments(
        adae.filter(F.col("received_at") < timestamp_ntz_lit(cutoff)),
        amendments.filter(F.col("amended_at") < timestamp_ntz_lit(cutoff)),
    )
    final = apply_amendments(adae, amendments)
    combined = union_all(
        filter_teaes_with_subject(snapshot).select(
            "aeterm", "usubjid", F.lit(snapshot is final).alias("is_final")
        )
        for snapshot in (interim, final)
    )
    in_interim = F.col("in_interim")
    in_final = F.col("in_final")
    return (
        combined.groupBy("aeterm", "usubjid")
        .agg(
            F.bool_or(~F.col("is_final")).alias("in_interim"),
            F.bool_or("is_final").alias("in_final"),
        )
        .groupBy("aeterm")
        .agg(
            F.count_if(in_interim).alias("n_interim"),
            F.count_if(in_final).alias("n_final"),
            F.count_if(~in_interim).alias("n_gained"),
            F.count_if(~in_final).alias("n_lost"),
        )
    )
