"""Dose-response models of TEAE incidence and time to onset, comparing each dose with placebo."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.conventions import HIGH_DOSE_ARM, LOW_DOSE_ARM, PLACEBO_ARM
from studyloom.functions.columns import is_finite, matching_labels
from studyloom.functions.statistics import log_sigmoid, sigmoid
from studyloom.models.likelihood import Likelihood, maximise_likelihood
from studyloom.plans.populations import flag_any_teae
from studyloom.plans.time_to_event import derive_follow_up_to_first_teae
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.scratch import checkpoint_dataframe

DOSE_ARMS = (LOW_DOSE_ARM, HIGH_DOSE_ARM)


def fit_teae_odds_model(
    adae: DataFrame,
    subjects: DataFrame,
    dose_arms: Sequence[str] = DOSE_ARMS,
    control_arm: str = PLACEBO_ARM,
) -> DataFrame:
    """Fit a logistic regression of any TEAE on dose, age and sex, returning one row per predictor.

    Subjects are aggregated by covariate pattern, so the fit iterates over a small table.
    Estimates are null if the likelihood has no unique, finite maximum.
    """
    eligible = subjects.filter(
        F.col("actarm").isin(control_arm, *dose_arms)
        & is_finite("age")
        & F.col("sex").isin("F", "M")
    )
    patterns = checkpoint_dataframe(
        flag_any_teae(eligible, adae)
        .groupBy("actarm", "age", "sex")
        .agg(F.count("*").alias("n"), F.count_if("had_teae").alias("n_affected"))
    )
    predictors = {
        "intercept": F.lit(1),
        **{arm.lower().replace(" ", "_"): F.col("actarm") == arm for arm in dose_arms},
        "age": F.col("age"),
        "female": F.col("sex") == "F",
    }
    values = [x.cast("double") for x in predictors.values()]
    fit = maximise_likelihood(
        patterns, _logistic_likelihood(values), _outcome_contrasts(patterns, values)
    )

    n_subjects = patterns.agg(F.sum("n")).first()[0] or 0
    nulls = [(None, None, None)] * len(predictors)
    estimates = (
        zip(fit.coefficients, fit.ratios(), fit.std_errors, strict=True)
        if fit
        else nulls
    )
    return create_literal_table(
        adae.sparkSession,
        [
            (name, *row, n_subjects)
            for name, row in zip(predictors, estimates, strict=True)
        ],
        "predictor string, coefficient double, odds_ratio double, std_error double, "
        "n_subjects bigint",
    )


def _outcome_contrasts(
    patterns: DataFrame, predictors: Sequence[Column]
) -> list[tuple]:
    """Return the predictor vectors, negated for subjects without a TEAE.

    The minimum and maximum age per arm, sex and outcome imply the constraints for all ages in
    between, so only a few rows are collected.
    """
    n_affected = F.col("n_affected")
    signs = matching_labels([(n_affected > 0, 1), (n_affected < F.col("n"), -1)])
    return (
        patterns.withColumn("sign", F.explode(signs))
        .groupBy("actarm", "sex", "sign")
        .agg(F.array(F.min("age"), F.max("age")).alias("ages"))
        .withColumn("age", F.explode("ages"))
        .select(*(F.col("sign") * x for x in predictors))
        .collect()
    )


def _logistic_likelihood(predictors: Sequence[Column]) -> Likelihood:
    n = F.col("n")
    n_affected = F.col("n_affected")
    logit = F.col("logit")
    n_unaffected = n - n_affected

    def build_columns(coefficients: Sequence[float]) -> dict[str, Column]:
        return {
            "logit": sum(
                x * beta for x, beta in zip(predictors, coefficients, strict=True)
            )
        }

    residual = n_affected * sigmoid(-logit) - n_unaffected * sigmoid(logit)
    weight = n / (2 + 2 * F.cosh(logit))
    return Likelihood(
        build_columns,
        value=n_affected * log_sigmoid(logit) + n_unaffected * log_sigmoid(-logit),
        score=[residual * x for x in predictors],
        information=[[weight * x * y for y in predictors] for x in predictors],
    )


def estimate_teae_hazard_ratios(
    adae: DataFrame,
    subjects: DataFrame,
    dose_arms: Sequence[str] = DOSE_ARMS,
    control_arm: str = PLACEBO_ARM,
) -> DataFrame:
    """Fit a Cox regression of time to first TEAE on dose, stratified by study.

    Returns one row per dose. With Breslow's method for ties, the likelihood needs only each study's
    daily counts per arm. Estimates are null if it has no unique, finite maximum.
    """
    arms = [*dose_arms, control_arm]
    follow_up = derive_follow_up_to_first_teae(
        adae, subjects.filter(F.col("actarm").isin(arms))
    )

    def count_per_arm(condition: Column) -> Column:
        return F.array(
            *(F.count_if(condition & (F.col("actarm") == arm)) for arm in arms)
        )

    risk_set_window = Window.partitionBy("studyid").orderBy(F.desc("study_day"))
    exit_counts = F.col("leaving")
    at_risk = (
        F.sum(exit_counts[arm_idx]).over(risk_set_window)
        for arm_idx in range(len(arms))
    )
    daily_counts = checkpoint_dataframe(
        follow_up.groupBy("studyid", "study_day")
        .agg(
            count_per_arm(F.lit(True)).alias("leaving"),
            count_per_arm(F.col("had_event")).alias("events"),
        )
        .withColumn("at_risk", F.array(*at_risk))
    )
    fit = maximise_likelihood(
        daily_counts,
        _breslow_likelihood(len(dose_arms)),
        _risk_contrasts(daily_counts, len(dose_arms)),
    )

    def sum_per_dose(col_name: str) -> Column:
        sums = (F.sum(F.col(col_name)[arm_idx]) for arm_idx in range(len(dose_arms)))
        return F.array(*(F.coalesce(total, F.lit(0)) for total in sums))

    n_subjects, n_events = daily_counts.agg(
        sum_per_dose("leaving"), sum_per_dose("events")
    ).first()
    nulls = [None] * len(dose_arms)
    ratios, std_errors = (fit.ratios(), fit.std_errors) if fit else (nulls, nulls)
    return create_literal_table(
        adae.sparkSession,
        zip(dose_arms, n_subjects, n_events, ratios, std_errors, strict=True),
        "actarm string, n_subjects bigint, n_events bigint, hazard_ratio double, std_error double",
    )


def _risk_contrasts(daily_counts: DataFrame, n_doses: int) -> list[list[int]]:
    """Return the dose indicators of each arm with an event minus those of each arm then at risk."""
    arm_pairs = (
        daily_counts.select(
            F.posexplode("events").alias("struck", "n_events"), "at_risk"
        )
        .select(
            "struck", "n_events", F.posexplode("at_risk").alias("exposed", "n_at_risk")
        )
        .filter(F.least("n_events", "n_at_risk") > 0)
        .select("struck", "exposed")
        .distinct()
    )
    return [
        [(dose == event_arm) - (dose == at_risk_arm) for dose in range(n_doses)]
        for event_arm, at_risk_arm in arm_pairs.collect()
    ]


def _breslow_likelihood(n_doses: int) -> Likelihood:
    """Build the partial likelihood over arrays of daily counts, with the control arm last."""
    doses = range(n_doses)
    events = F.col("events")
    effects = F.col("effects")
    hazards = F.col("hazards")

    def build_columns(coefficients: Sequence[float]) -> dict[str, Column]:
        betas = [F.lit(beta) for beta in (*coefficients, 0.0)]
        weighted = (
            F.col("at_risk")[arm_idx] * F.exp(beta)
            for arm_idx, beta in enumerate(betas)
        )
        return {"effects": F.array(*betas), "hazards": F.array(*weighted)}

    n_events = sum(events[arm_idx] for arm_idx in range(n_doses + 1))
    total_hazard = sum(hazards[arm_idx] for arm_idx in range(n_doses + 1))
    shares = [F.try_divide(hazards[dose], total_hazard) for dose in doses]
    return Likelihood(
        build_columns,
        value=sum(events[dose] * effects[dose] for dose in doses)
        - n_events * F.log(total_hazard),
        score=[events[dose] - n_events * shares[dose] for dose in doses],
        information=[
            [n_events * shares[i] * (int(i == j) - shares[j]) for j in doses]
            for i in doses
        ],
    )
