"""How likely numbers are to fall silent: a model learned from earlier weeks, scoring the present one.

What is known about a number at some day is how lately, how often and on how
many days it was active in the two weeks before. The model learns from days
whose following week is already known, and is saved so that later weeks can be
scored with it. No step looks beyond the day it stands for.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.plans.usage import RECENT_SINCE, _tables, originations
from cellflow.session import run_dir

#: days of activity that the features cover, and days of silence that count as churn
HISTORY_DAYS = 14
HORIZON_DAYS = 7
#: how many successive days the model learns from
TRAINING_DAYS = 4
#: coarse features: they have a few thousand different values together, however many numbers there are
FEATURES = ["recency", "days_lately", "days_before", "volume"]
TERMS = [*FEATURES, "recency_squared", "volume_squared", "recency_volume"]


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (number, day, n_events) for every day on which a number sent an SMS or placed a call."""
    events = originations(_tables(spark, tables_dir), distinct=False).where("number is not null")
    return events.groupBy("number", F.col("event_date").alias("day")).agg(F.count("*").alias("n_events"))


def features_at(activity: DataFrame, days: Column) -> DataFrame:
    """One row (number, at, features, churned) for each of ``days``, an array of dates, and number active before it.

    The features use only days before ``at``; ``churned`` says that the week from ``at`` on has no activity.
    """
    at = activity.withColumn("at", F.explode(days)).withColumn("age", F.datediff("at", "day"))
    lately, before = F.col("age").between(1, 7), F.col("age").between(8, HISTORY_DAYS)
    count = F.coalesce(F.sum(F.when(lately | before, F.col("n_events"))), F.lit(0))
    return (
        at.where(F.col("age") > -HORIZON_DAYS)
        .groupBy("number", "at")
        .agg(
            F.min(F.when(F.col("age") > 0, F.least("age", F.lit(HISTORY_DAYS + 1)))).alias("recency"),
            F.count_if(lately).alias("days_lately"),
            F.count_if(before).alias("days_before"),
            F.round(2 * F.log2(1 + count)).alias("volume"),
            (F.count_if(F.col("age") <= 0) == 0).alias("churned"),
        )
        .where("recency is not null")
    )


def _with_terms(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {
            "recency_squared": F.col("recency") * F.col("recency"),
            "volume_squared": F.col("volume") * F.col("volume"),
            "recency_volume": F.col("recency") * F.col("volume"),
        }
    )


def fit_churn_model(activity: DataFrame, today: str) -> PipelineModel:
    """Learn from the latest days whose following week ended before ``today``.

    Numbers with equal features are one weighted example, so the table that the
    model is fitted on stays small, and its order, and so the model, is always the same.
    """
    last = F.date_sub(F.lit(today).cast("date"), HORIZON_DAYS)
    known = activity.where(F.col("day") < F.lit(today).cast("date"))
    examples = features_at(known, F.sequence(F.date_sub(last, TRAINING_DAYS - 1), last))
    examples = examples.groupBy(*FEATURES, F.col("churned").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    # one light example of either kind, so that a table without any still gives a model
    both = activity.sparkSession.range(2).select(
        F.lit(HISTORY_DAYS // 2).alias("recency"), *[F.lit(0).alias(c) for c in FEATURES[1:]], F.col("id").cast("double"), F.lit(0.5)
    )
    examples = _with_terms(examples.union(both)).coalesce(1).sortWithinPartitions(*FEATURES, "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=200, tol=1e-9)
    return Pipeline(stages=[VectorAssembler(inputCols=TERMS, outputCol="features"), model]).fit(examples)


def score_churn(activity: DataFrame, model: PipelineModel, today: str) -> DataFrame:
    """Every number active before ``today``: whether the week from then on is silent, and how likely that seemed."""
    now = features_at(activity, F.array(F.lit(today).cast("date")))
    scored = model.transform(_with_terms(now))
    return scored.select("number", "churned", vector_to_array("probability")[1].alias("churn_score"))


def churn_scores(spark: SparkSession, tables_dir: str, today: str = RECENT_SINCE[:10]) -> DataFrame:
    """Score how likely each active number is to fall silent in the coming week.

    The model is trained on the weeks before, saved, and read back for scoring.
    """
    activity = daily_activity(spark, tables_dir)
    path = run_dir(spark, "churn_model")
    fit_churn_model(activity, today).save(path)
    return score_churn(activity, PipelineModel.load(path), today)
