"""A recession-flag classifier over the dashboard table, trained and scored with Spark ML.

Features per region and month: the policy rate, YoY inflation, unemployment
and the 12-row change in unemployment (a rising jobless rate leads the flag).
One logistic-regression model is fitted across all regions (distributed
gradient steps over the training rows), then every month on or after the
cut-off is scored.  Rows missing a feature are not scored.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["fed_funds_rate", "cpi_yoy", "unemployment", "unemployment_change"]


class Nowcast(NamedTuple):
    scores: DataFrame
    holdout_accuracy: float
    baseline_accuracy: float
    holdout_auc: float


def nowcast_features(wide: DataFrame) -> DataFrame:
    w = Window.partitionBy("region_id").orderBy("obs_date")
    return wide.select(
        "region_id",
        "obs_date",
        F.col("fed_funds_rate").cast("double").alias("fed_funds_rate"),
        F.col("cpi_yoy").cast("double").alias("cpi_yoy"),
        F.col("unemployment").cast("double").alias("unemployment"),
        (F.col("unemployment") - F.lag("unemployment", 12).over(w)).cast("double").alias("unemployment_change"),
        F.when(F.col("is_recession").isin(0, 1), F.col("is_recession").cast("double")).alias("label"),
    ).na.drop(subset=FEATURES)


def recession_nowcast(wide: DataFrame, score_from: dt.date = dt.date(2020, 1, 1)) -> Nowcast:
    """Fit on labelled months before ``score_from``; score every month from it on."""
    rows = nowcast_features(wide)
    cut = F.lit(score_from)
    train = rows.where((F.col("obs_date") < cut) & F.col("label").isNotNull())
    # Recessions are rare; weight each class by the inverse of its share so the
    # model does not settle on "never".
    share = train.agg(F.avg("label")).first()[0] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    train = train.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share)))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(rows.where(F.col("obs_date") >= cut))
    scores = scored.select(
        "region_id",
        "obs_date",
        *FEATURES,
        F.col("label").cast("smallint").alias("is_recession"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("smallint").alias("predicted"),
    )
    held = scores.where(F.col("is_recession").isNotNull()).agg(
        F.avg((F.col("predicted") == F.col("is_recession")).cast("double")).alias("acc"),
        F.avg(F.col("is_recession").cast("double")).alias("rate"),
    ).first()
    acc = float(held.acc) if held.acc is not None else float("nan")
    base = max(held.rate, 1 - held.rate) if held.rate is not None else float("nan")
    labelled = scored.where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(labelled)
    return Nowcast(scores, acc, float(base), float(auc))
