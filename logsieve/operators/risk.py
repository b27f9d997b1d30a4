"""A failure-risk model: the chance that a log event fails, from its action,
region, app version and UTC hour of day.

It is a Spark ML pipeline (category indexing, one-hot encoding, logistic
regression), trained with distributed gradient steps over clean log rows.
Categories unseen in training, and NULL region or version, get their own
"unknown" slot instead of failing the scoring job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("action", "region", "version", "hour")
LABEL = "failed"


def risk_features(clean: DataFrame) -> DataFrame:
    """Model inputs: the four categories as text, plus the 0/1 failure label."""
    return clean.select(
        "log_id",
        "timestamp",
        "action",
        F.coalesce(F.col("region"), F.lit("(none)")).alias("region"),
        F.coalesce(F.col("version"), F.lit("(none)")).alias("version"),
        F.lpad(F.hour("timestamp").cast("string"), 2, "0").alias("hour"),
        (F.col("status") == F.lit("failed")).cast("double").alias(LABEL),
    )


def fit_failure_risk(train: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the pipeline on rows shaped by :func:`risk_features`."""
    indexed = [f"{c}_idx" for c in CATEGORIES]
    stages = [StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep")]
    stages.append(
        OneHotEncoder(
            inputCols=indexed,
            outputCols=[f"{c}_vec" for c in CATEGORIES],
            handleInvalid="keep",
        )
    )
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES], outputCol="features"))
    stages.append(LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=reg_param, maxIter=max_iter))
    return Pipeline(stages=stages).fit(train)


def score_failure_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with their predicted chance of failure, ``failure_risk``."""
    scored = model.transform(rows)
    return scored.select(
        "log_id",
        "timestamp",
        *CATEGORIES,
        F.col(LABEL).cast("int").alias(LABEL),
        vector_to_array("probability")[1].alias("failure_risk"),
    )


def failure_risk(clean: DataFrame, split_at) -> DataFrame:
    """Train on clean rows before ``split_at`` and score the rows from then on.

    Training reads the rows many times, so ``clean`` should be a stored table.
    """
    rows = risk_features(clean)
    model = fit_failure_risk(rows.where(F.col("timestamp") < F.lit(split_at)))
    return score_failure_risk(model, rows.where(F.col("timestamp") >= F.lit(split_at)))
