"""Purchase propensity: a logistic regression over each session's own clean fields.

Training and scoring are Spark ML stages (indexers, one-hot encoding, assembler, logistic
regression), distributed like any other job; no deal data enters the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.session import materialize

CATEGORICAL = ("medium", "channel_group", "source", "device", "city", "visit_bucket", "hour", "weekday", "has_query", "has_campaign")


def session_features(sessions: DataFrame) -> DataFrame:
    """Categorical features from a clean session row alone."""
    visit = F.when(F.col("visit_number").isNull(), "unknown").when(F.col("visit_number") >= 5, "5+").otherwise(
        F.col("visit_number").cast("string")
    )
    return sessions.select(
        "session_id",
        "session_date",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in ("medium", "channel_group", "source", "device", "city")],
        visit.alias("visit_bucket"),
        F.coalesce(F.hour("session_start").cast("string"), F.lit("unknown")).alias("hour"),
        F.coalesce(F.dayofweek("session_start").cast("string"), F.lit("unknown")).alias("weekday"),
        F.col("landing_path").contains("?").cast("string").alias("has_query"),
        F.col("campaign").isNotNull().cast("string").alias("has_campaign"),
    )


def conversion_propensity(sessions: DataFrame, labels: DataFrame, split_date, reg_param: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Trains on sessions dated before ``split_date`` and scores every session from that date on.

    ``labels`` holds session_id and converted. Returns (scores, scored rows with labels) so the
    caller can measure quality on later outcomes.
    """
    split = dt.date.fromisoformat(str(split_date))
    feats = materialize(session_features(sessions.filter(F.col("session_date").isNotNull())).join(
        labels.select("session_id", F.col("converted").cast("double").alias("label")), "session_id", "left"
    ).fillna({"label": 0.0}))  # read by every stage of the training and by the scoring
    train = feats.filter(F.col("session_date") < F.lit(split))
    score = feats.filter(F.col("session_date") >= F.lit(split))
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc")]
    stages.append(OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score).select(
        "session_id", vector_to_array("probability")[1].alias("score"), "label"
    )
    return scored.select("session_id", "score"), scored
