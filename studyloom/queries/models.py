"""Queries for regression models, signal detection and model-based suggestions."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.jobs.disposition import load_dictionary
from studyloom.models import coding, dose_response, dropout, safety_signals
from studyloom.sources.domains import Domains
from studyloom.sources.scratch import create_scratch_folder


def teae_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios for any treatment-emergent event by dose, adjusted for age and sex."""
    return dose_response.fit_teae_odds_model(
        *Domains(spark, data_dir).load("adae", "dm")
    )


def teae_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios for the first treatment-emergent event by dose, stratified by study."""
    return dose_response.estimate_teae_hazard_ratios(
        *Domains(spark, data_dir).load("adae", "dm")
    )


def shrunken_safety_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by probability of excess over placebo, shrinking rare terms towards their class."""
    return safety_signals.shrunken_safety_signals(
        *Domains(spark, data_dir).load("adae", "dm")
    )


def learned_question_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's filter with a model trained on the reviewed questions."""
    questions = Domains(spark, data_dir)["questions"]
    return coding.train_question_router(
        questions, create_scratch_folder(spark, "question-router")
    )


def suggest_disposition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard term for each free-text disposition reason."""
    domains = Domains(spark, data_dir)
    output = create_scratch_folder(spark, "disposition-codes")
    return coding.suggest_disposition_codes(
        domains["ds_raw"], load_dictionary(domains), output
    )


def suggest_organ_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an organ class for each reported adverse-event term."""
    adae = Domains(spark, data_dir)["adae"]
    return coding.suggest_organ_class(
        adae, create_scratch_folder(spark, "organ-classes")
    )


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subject's risk of dropout before week 24, as of four weeks of treatment."""
    tables = Domains(spark, data_dir).load("dm", "adae", "vs")
    return dropout.publish_dropout_risk(
        *tables, create_scratch_folder(spark, "dropout")
    )
