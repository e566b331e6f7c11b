"""Co-occurrence analysis of TEAEs within subjects."""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.dates import date_bucket
from studyloom.operators.counting import (
    count_records_by,
    subject_count_subquery,
    count_subjects_by,
)
from studyloom.operators.joins import lookup_join
from studyloom.operators.skew import SkewedKeys
from studyloom.plans.events import with_onset_date
from studyloom.plans.populations import filter_teaes_with_subject
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.scratch import checkpoint_dataframe, materialise_to_parquet


def term_pairs(adae: DataFrame, days: int = 7, tile_terms: int = 256) -> DataFrame:
    """Count subjects per co-occurring term pair, overall and within ``days``, and compute lift.

    Records are aggregated to one row per subject and term before the self-join, so each match
    adds one to ``n_both``. Matches are partially aggregated before the shuffle.
    """
    dated_events = with_onset_date(filter_teaes_with_subject(adae)).dropna(
        subset=["aeterm", "onset_date"]
    )
    onsets = F.collect_set(F.unix_date("onset_date")).alias("onsets")
    subject_terms = checkpoint_dataframe(
        dated_events.groupBy("usubjid", "aeterm").agg(onsets)
    )
    term_counts = count_records_by(subject_terms, ["aeterm"], "n")

    has_co_onset = F.exists(
        "onsets_a", lambda a: F.exists("onsets_b", lambda b: F.abs(a - b) <= days)
    )
    pairs = checkpoint_dataframe(
        _self_join_terms(subject_terms, ["usubjid"], tile_terms)
        .groupBy("term_a", "term_b")
        .agg(
            F.count("*").alias("n_both"),
            F.count_if(has_co_onset).alias("n_within_week"),
        )
    )
    enriched = pairs
    for term_col, count_col in (("term_a", "n_a"), ("term_b", "n_b")):
        counts = term_counts.toDF(term_col, count_col)
        enriched = lookup_join(
            enriched, counts, [term_col], "inner", heavy=SkewedKeys(pairs, [term_col])
        )
    lift = (
        F.col("n_both")
        / F.col("n_a")
        * subject_count_subquery(subject_terms)
        / F.col("n_b")
    ).alias("lift")
    return enriched.select(
        "term_a", "term_b", "n_a", "n_b", "n_both", "n_within_week", lift
    )


def terms_starting_together(
    adae: DataFrame, days: int = 7, tile_terms: int = 256
) -> DataFrame:
    """Count subjects for each pair of terms with onsets within ``days`` of each other.

    Unlike ``term_pairs``, this joins only terms in the same or adjacent date buckets, so
    the cost is linear in the length of a subject's history.
    """
    dated_events = with_onset_date(filter_teaes_with_subject(adae)).dropna(
        subset=["aeterm", "onset_date"]
    )
    onset_bucket = date_bucket("onset_date", days + 1)
    onset_day = F.unix_date("onset_date")
    is_onset_bucket = F.col("block") == onset_bucket
    onsets = F.struct(
        F.min(F.when(is_onset_bucket, onset_day)).alias("first_inside"),
        F.max(onset_day).alias("last_so_far"),
    )
    bucketed = checkpoint_dataframe(
        dated_events.withColumn(
            "block", F.explode(F.array(onset_bucket, onset_bucket + 1))
        )
        .groupBy("usubjid", "block", "aeterm")
        .agg(onsets.alias("onsets"))
    )
    a, b = F.col("onsets_a"), F.col("onsets_b")
    gap = F.least(a.first_inside - b.last_so_far, b.first_inside - a.last_so_far)
    co_onset_pairs = _self_join_terms(
        bucketed, ["usubjid", "block"], tile_terms
    ).filter(gap <= days)
    return count_subjects_by(co_onset_pairs, ["term_a", "term_b"])


def _self_join_terms(
    subject_terms: DataFrame, by: Sequence[str], tile_terms: int
) -> DataFrame:
    """Generate the term pairs in each group, with ``term_a < term_b`` in code point order.

    Groups with more than ``tile_terms`` terms are split into tiles to spread the join across tasks.
    """
    multi_term_groups = count_records_by(subject_terms, by, "n_terms").filter(
        F.col("n_terms") > 1
    )
    subject_terms = lookup_join(subject_terms, multi_term_groups, by, "inner")
    n_tiles = F.ceil(F.col("n_terms") / tile_terms)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return subject_terms.select(
            *by,
            F.pmod(F.xxhash64("aeterm"), n_tiles).alias(f"tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias(f"tile_{other_suffix}"),
            F.col("aeterm").alias(f"term_{suffix}"),
            F.col("onsets").alias(f"onsets_{suffix}"),
        )

    joined = build_join_side("a", "b").join(
        build_join_side("b", "a"), [*by, "tile_a", "tile_b"]
    )
    return joined.filter(F.col("term_a") < F.col("term_b"))


def frequent_term_sets(
    adae: DataFrame, min_subjects: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of two or more terms with parallel FP-growth.

    An itemset must occur in at least ``min_subjects`` subjects and ``min_percent`` percent of those
    with a non-null TEAE term. Infrequent terms cannot qualify, so they are pruned first, which
    bounds each subject's basket size.
    """
    valid_events = filter_teaes_with_subject(adae).select("usubjid", "aeterm").dropna()
    subject_terms = materialise_to_parquet(valid_events.distinct(), "term-histories")
    n_affected = subject_terms.select("usubjid").distinct().count()
    threshold = max(min_subjects, -(-n_affected * min_percent // 100))

    frequent_terms = count_records_by(subject_terms, ["aeterm"], "n").filter(
        F.col("n") >= threshold
    )
    baskets = checkpoint_dataframe(
        lookup_join(subject_terms, frequent_terms, ["aeterm"], "semi")
        .groupBy("usubjid")
        .agg(F.collect_list("aeterm").alias("items"))
        .filter(F.size("items") > 1)
    )
    n_baskets = baskets.count()
    if n_baskets < threshold:
        item_sets = create_literal_table(
            adae.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        # Subtract 0.5 so that FPGrowth's minimum count rounds up to exactly the threshold.
        fp_growth = FPGrowth(minSupport=(threshold - 0.5) / n_baskets)
        item_sets = fp_growth.fit(baskets).freqItemsets
    return item_sets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("terms"),
        F.size("items").alias("n_terms"),
        F.col("freq").alias("n_subjects"),
        F.try_divide("freq", F.lit(n_affected)).alias("support"),
    )
