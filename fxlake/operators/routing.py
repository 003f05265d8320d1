"""Question routing: numeric, conceptual or hybrid answering, learned from labelled questions.

A Spark ML pipeline (token and bigram hashing, then multinomial naive Bayes) is fitted
on the labelled questions in a single aggregation pass and applied to all of them. Texts are normalised
first (lower case, Unicode white space collapsed), so questions that differ only in
case or spacing get the same route.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTES = ("numeric", "conceptual", "hybrid")
DEFAULT_ROUTE = "numeric"


def normalized_text(text: Column) -> Column:
    """Lower-cased text with every run of Unicode white space (NBSP included) as one space."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def fit_router(labelled: DataFrame, features: int = 1 << 14, smoothing: float = 1.0) -> PipelineModel:
    """Fit the router on rows with ``text`` and a ``route`` label."""
    data = labelled.select(normalized_text(F.col("text")).alias("norm"), "route") \
        .filter(F.col("norm") != "")
    stages = [
        StringIndexer(inputCol="route", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="norm", outputCol="tokens", pattern=r"[\p{L}\p{Nd}]+", gaps=False,
                       toLowercase=False),
        NGram(n=2, inputCol="tokens", outputCol="bigrams"),
        HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=features),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=features),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features"),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(data)


def route(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """One route per question; NULL or blank text gets the default route."""
    labels = model.stages[0].labels
    norm = questions.select("question_id", normalized_text(F.col("text")).alias("norm"))
    scored = model.transform(norm.filter(F.col("norm") != ""))
    names = F.array(*[F.lit(x) for x in labels])
    predicted = scored.select("question_id",
                              F.element_at(names, F.col("prediction").cast("int") + 1).alias("route"))
    blank = norm.filter(F.col("norm").isNull() | (F.col("norm") == "")) \
        .select("question_id", F.lit(DEFAULT_ROUTE).alias("route"))
    return predicted.unionByName(blank)
