"""Spark ML pipelines: a text classifier for condition phrases and k-means clusters of weather days."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.text import WEATHER_CATEGORIES


def normalised_text(c):
    """Lower-cased phrase with white space collapsed, so case and padding never change a prediction."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def labelled_phrases(labels: DataFrame) -> DataFrame:
    """Hand-labelled phrases with a valid category (trimmed, case ignored), as (label_id, text, category)."""
    named = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    category = F.coalesce(*[F.when(named == name.lower(), name) for name in WEATHER_CATEGORIES])
    return labels.select("label_id", normalised_text(F.col("phrase_long")).alias("text"), category.alias("category")).filter(
        F.col("category").isNotNull() & F.col("text").isNotNull()
    )


def classifier_pipeline(num_features: int = 1 << 14, smoothing: float = 0.2) -> Pipeline:
    """Word and word-pair presence features into multinomial naive Bayes.

    Naive Bayes trains in a single aggregation pass over the labelled rows, however many there are.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="error"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features, binary=True),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features, binary=True),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit the phrase classifier on labelled rows (`text`, `category`)."""
    return classifier_pipeline().fit(labelled)


def predict_categories(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted category for each row of `texts` (column `text`), as `predicted_category`."""
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    scored = model.transform(texts.withColumn("category", F.lit(WEATHER_CATEGORIES[0])))
    return to_label.transform(scored)


def held_out_accuracy(model: PipelineModel, held: DataFrame) -> float | None:
    """Share of held-out rows whose prediction equals their category."""
    scored = predict_categories(model, held.withColumnRenamed("category", "truth"))
    row = scored.agg(F.avg((F.col("predicted_category") == F.col("truth")).cast("double")).alias("a")).collect()[0]
    return row["a"]


#: What stations send for a measure that they do not have.
NO_READING = -999.0
WEATHER_FEATURES = ("temperature_avg", "humidity_relative_avg", "wind_speed_avg", "precipitation_probability")


def kmeans_days(days: DataFrame, k: int = 4, features=WEATHER_FEATURES, seed: int = 7):
    """Cluster days on standardised measures with k-means||; returns (rows with `cluster`, fitted model).

    Days that lack a measure, as null, NaN or `NO_READING`, belong to no cluster and are left out. Without any day
    left there are no rows and no model.
    """
    complete = days
    for f in features:
        complete = complete.filter(F.col(f).isNotNull() & ~F.isnan(F.col(f)) & (F.col(f) != NO_READING))
    if complete.isEmpty():
        return complete.withColumn("cluster", F.lit(None).cast("int")), None
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
        ]
    )
    model = pipeline.fit(complete)
    return model.transform(complete).drop("raw_features", "features"), model
