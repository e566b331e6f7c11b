"""Predict, four weeks into treatment, which subjects will drop out before week 24."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import SEVERITY_LEVELS
from studyloom.functions.clinical import is_flagged
from studyloom.functions.columns import is_finite
from studyloom.functions.dates import dtc_to_date
from studyloom.operators.joins import union_all
from studyloom.sources.folders import Folder
from studyloom.sources.scratch import checkpoint_dataframe
from studyloom.sources.stored import StoredTable

RISKS, PERFORMANCE = "risks", "performance"

PREDICTION_DAY = 28
PLANNED_DAYS = 168

_CATEGORICAL_FEATURES = ("sex", "actarm", "studyid")
_COUNT_FEATURES = (
    "n_prior_events",
    "n_events",
    "n_severe",
    "n_serious",
    "n_visit_days",
)
_NUM_HASH_FEATURES = 2**12
_RIDGE_PENALTY = 0.01


def build_dropout_features(dm: DataFrame, adae: DataFrame, vs: DataFrame) -> DataFrame:
    """Build features as of the prediction day, and the label, for subjects still on treatment."""
    treatment_start = dtc_to_date("rfxstdtc")
    days_treated = F.datediff(dtc_to_date("rfxendtc"), treatment_start)
    subjects = dm.filter(days_treated >= PREDICTION_DAY).select(
        "usubjid",
        F.when(F.substring("usubjid", -1, 1).isin("0", "5"), "test")
        .otherwise("train")
        .alias("split"),
        (days_treated < PLANNED_DAYS).alias("left_early"),
        treatment_start.alias("start"),
        F.when(is_finite("age"), F.col("age")).alias("age"),
        *_CATEGORICAL_FEATURES,
    )

    event_days = adae.groupBy("usubjid", dtc_to_date("aestdtc").alias("date")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("aesev") == SEVERITY_LEVELS[-1]).alias("severe"),
        F.count_if(is_flagged("aeser")).alias("serious"),
    )
    visit_days = vs.select("usubjid", dtc_to_date("vsdtc").alias("date")).distinct()
    daily_counts = union_all(
        [event_days, visit_days.withColumn("visits", F.lit(1))],
        allow_missing_columns=True,
    )

    days_since_start = F.datediff("date", "start")
    on_treatment = days_since_start.between(0, PREDICTION_DAY - 1)

    def sum_in_period(name: str, period: Column) -> Column:
        return F.coalesce(F.sum(F.when(period, F.col(name))), F.lit(0))

    return (
        subjects.join(daily_counts, "usubjid", "left")
        .groupBy(*subjects.columns)
        .agg(
            sum_in_period("events", days_since_start < 0).alias("n_prior_events"),
            sum_in_period("events", on_treatment).alias("n_events"),
            sum_in_period("severe", on_treatment).alias("n_severe"),
            sum_in_period("serious", on_treatment).alias("n_serious"),
            sum_in_period("visits", on_treatment).alias("n_visit_days"),
        )
    )


def predict_dropout(features: DataFrame) -> DataFrame:
    """Add each subject's ``risk``, from a ridge logistic regression fitted on the ``train`` rows.

    If the training set lacks either class, every subject gets its Laplace-smoothed dropout rate.
    """
    features = checkpoint_dataframe(features)
    is_training = F.col("split") == "train"
    n_training, n_dropouts, mean_age = (
        features.filter(is_training)
        .agg(F.count("*"), F.count_if("left_early"), F.avg("age"))
        .first()
    )
    if n_dropouts in (0, n_training):
        return features.withColumn("risk", F.lit((n_dropouts + 1) / (n_training + 2)))

    prepared = features.withColumns(
        {
            "label": F.col("left_early").cast("double"),
            "age": F.coalesce("age", F.lit(mean_age or 0.0)),
            **{name: F.log1p(name) for name in _COUNT_FEATURES},
        }
    )
    hasher = FeatureHasher(
        inputCols=["age", *_COUNT_FEATURES, *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(regParam=_RIDGE_PENALTY)
    model = Pipeline(stages=[hasher, regression]).fit(prepared.filter(is_training))
    return model.transform(prepared).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def publish_dropout_risk(
    dm: DataFrame, adae: DataFrame, vs: DataFrame, output: Folder
) -> DataFrame:
    """Publish every subject's risk, and the area under the ROC curve on the ``test`` subjects."""
    predictions = predict_dropout(build_dropout_features(dm, adae, vs))
    risks = StoredTable(output / RISKS).replace(
        predictions.select("usubjid", "split", "left_early", "risk")
    )

    test_set = risks.filter(F.col("split") == "test").withColumn(
        "label", F.col("left_early").cast("double")
    )
    has_both_classes = test_set.select("label").distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(test_set) if has_both_classes else None
    StoredTable(output / PERFORMANCE).replace(
        test_set.agg(
            F.count("*").alias("n_test"),
            F.lit(auc).cast("double").alias("area_under_roc"),
            F.avg("risk").alias("mean_risk"),
            F.avg("label").alias("share_left_early"),
        )
    )
    return risks
