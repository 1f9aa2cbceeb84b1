"""Predict from a review's text whether it recommends the game.

A Spark ML pipeline, trained and applied on the cluster:

1. tokens: lower-cased words split on anything that is not a letter or digit,
   plus character bigrams of the text without spaces (two of the review
   languages are written without spaces, where bigrams stand in for words),
   plus the review language;
2. hashed term frequencies (no vocabulary pass, fixed memory), weighted by IDF;
3. logistic regression.

Empty or missing texts still get a prediction (from the language token and the
intercept).  The fitted pipeline is saved to storage for reuse on new reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_FEATURES = 1 << 18

_TOKENIZE = """
SELECT *,
       filter(split(lower(coalesce(review_text, '')), '[^\\\\p{L}\\\\p{N}]+'), w -> w != '') AS __words,
       filter(split(regexp_replace(lower(coalesce(review_text, '')), '\\\\s+', ''), ''), c -> c != '') AS __chars
FROM __THIS__
"""

_COMBINE = """
SELECT *,
       concat(__words, __bigrams, array(concat('lang=', coalesce(language, '')))) AS __tokens
FROM __THIS__
"""


def sentiment_pipeline(reg_param: float = 0.02, max_iter: int = 60) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=_TOKENIZE),
            NGram(n=2, inputCol="__chars", outputCol="__bigrams"),
            SQLTransformer(statement=_COMBINE),
            HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="__tf", outputCol="__features", minDocFreq=2),
            LogisticRegression(
                featuresCol="__features", labelCol="__label", predictionCol="__prediction",
                probabilityCol="__probability", rawPredictionCol="__raw",
                regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
            ),
        ]
    )


def train_sentiment_model(labelled: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on reviews with a non-NULL ``is_positive``, using text and language only."""
    rows = labelled.where(F.col("is_positive").isNotNull()).select(
        "review_text", "language", F.col("is_positive").cast("double").alias("__label")
    )
    return sentiment_pipeline(**params).fit(rows)


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id, appid, is_positive, score, predicted`` for every review row."""
    scored = model.transform(reviews)
    score = vector_to_array("__probability")[1]
    return scored.select(
        "review_id",
        "appid",
        "is_positive",
        score.alias("score"),
        (score >= F.lit(0.5)).alias("predicted"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
