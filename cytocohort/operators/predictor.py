"""Predicting a subject's response from baseline population shares.

Each subject is one example: its features are the mean baseline share of each
tested population over its baseline cohort samples, and its label is whether it
responded. A fixed fifth of the subjects, chosen by a hash of the subject id, is
held out; a logistic regression is fitted on the rest with Spark MLlib, whose
optimiser aggregates gradients across the cluster. Every subject is scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.schema import ARMS, POPULATIONS

HOLDOUT_BUCKETS = 5


def subject_features(baseline_responders: DataFrame, populations=POPULATIONS, arms=ARMS) -> DataFrame:
    """One row per subject with all tested shares present: subject, label and one column per population."""
    rows = baseline_responders.filter(
        F.col("population").isin(list(populations)) & F.col("percentage").isNotNull())
    wide = (
        rows.groupBy("subject", "response").pivot("population", list(populations))
        .agg(F.mean("percentage"))
    )
    label = F.when(F.col("response") == F.lit(arms[0]), F.lit(1.0)).otherwise(F.lit(0.0))
    held_out = F.pmod(F.xxhash64("subject"), F.lit(HOLDOUT_BUCKETS)) == 0
    return wide.dropna(subset=list(populations)).select(
        "subject", label.alias("label"), F.when(held_out, "test").otherwise("train").alias("split"),
        *populations)


def fit(features: DataFrame, populations=POPULATIONS, reg_param: float = 0.0, max_iter: int = 100):
    assembler = VectorAssembler(inputCols=list(populations), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                               standardization=True, tol=1e-10).fit(
        assembler.transform(features.filter(F.col("split") == "train")))
    return assembler, model


def response_predictions(features: DataFrame, populations=POPULATIONS, reg_param: float = 0.0) -> DataFrame:
    """Every subject with its split, label, predicted probability of response and predicted label.

    Scoring applies the fitted coefficients as a column expression, which keeps it
    inside generated JVM code and ships no model object to the tasks.
    """
    _, model = fit(features, populations, reg_param)
    coefficients = model.coefficients.toArray().tolist()
    margin = F.lit(float(model.intercept))
    for name, beta in zip(populations, coefficients):
        margin = margin + F.lit(float(beta)) * F.col(name)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return features.select(
        "subject", "split", "label", probability.alias("probability"),
        F.when(probability > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def held_out_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve on the held-out subjects."""
    test = predictions.filter(F.col("split") == "test")
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
