"""A real/bogus classifier trained on human vetting verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from nightsky.sources.scratch import materialize


def with_label(df: DataFrame, vettings: DataFrame, topic: str) -> DataFrame:
    """Add `label` by majority vote on `topic`: 1 for real, 0 for bogus, null for a tie or no votes."""
    vote_sql = "CASE lower(trim(verdict)) WHEN 'real' THEN 1 WHEN 'bogus' THEN -1 END"
    net_votes = (
        vettings.filter(col("topic") == topic)
        .groupBy("foundid")
        .agg(expr(f"sum({vote_sql}) AS balance"))
    )
    return df.join(
        net_votes.selectExpr("foundid", "int(nullif(balance, 0) > 0) AS label"),
        "foundid",
        "left",
    )


def train(examples: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit a logistic regression to the labelled examples and save it to the new directory `path`.

    Unlike a tree ensemble, the fit does not depend on how the examples are partitioned.
    If either class is missing, the saved model yields a probability of 0.5 for every row.
    """
    labelled = materialize(
        examples.filter("label IS NOT NULL").select("label", *features)
    )
    stages = [VectorAssembler(inputCols=list(features), outputCol="features")]
    if labelled.select("label").distinct().count() == 2:
        stages.append(LogisticRegression(regParam=0.01, tol=1e-5))
    Pipeline(stages=stages).fit(labelled).save(path)


def with_probability(df: DataFrame, path: str) -> DataFrame:
    """Add `p_real`, the probability of being real as predicted by the model saved at `path`."""
    scored = PipelineModel.load(path).transform(df)
    p_real = (
        vector_to_array(scored["probability"])[1]
        if "probability" in scored.columns
        else lit(0.5)
    )
    return scored.select(*df.columns, p_real.alias("p_real"))
