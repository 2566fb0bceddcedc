"""Predict a review's rating (0..5) from its text with a distributed text classifier.

The pipeline is plain Spark ML: lower-cased word tokens, hashed term
frequencies, IDF weights and a multinomial logistic regression
over the six ratings.  Every stage is fitted with distributed aggregations
over the training rows, so training data never passes through the driver;
the fitted pipeline is saved so later scoring jobs can load it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame, functions as F


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a rating in 0..5."""
    return reviews.where(F.col("text").isNotNull() & F.col("rating").between(0, 5))


def training_set(reviews: DataFrame) -> DataFrame:
    return usable_reviews(reviews).where(F.col("id") % 5 != 0)


def held_out_set(reviews: DataFrame) -> DataFrame:
    return usable_reviews(reviews).where(F.col("id") % 5 == 0)


def rating_pipeline(num_features: int = 1 << 16, max_iter: int = 200,
                    reg_param: float = 0.02) -> Pipeline:
    """Word pairs were tried as extra terms and lowered held-out accuracy, so words only."""
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+",
                            toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=0)
    label = SQLTransformer(statement="SELECT *, CAST(rating AS DOUBLE) AS label FROM __THIS__")
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=0.0, featuresCol="features", labelCol="label")
    return Pipeline(stages=[tokens, tf, idf, label, lr])


def fit_rating_model(reviews: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the training rows (id % 5 != 0) only, using their text and rating."""
    train = training_set(reviews).select("text", "rating")
    # The optimiser passes over the rows once per iteration; a table stored as
    # a few large files would otherwise keep most cores idle in every pass.
    train = train.repartition(train.sparkSession.sparkContext.defaultParallelism)
    model = rating_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_ratings(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """One predicted whole rating 0..5 per review."""
    scored = model.transform(reviews.select("id", "text", F.lit(0).alias("rating")))
    return scored.select("id", F.col("prediction").cast("int").alias("predicted_rating"))
