"""Sentiment learnt from review text, for reviews whose score is missing.

Clean reviews that have a score carry a score-based sentiment label. Their title and message are
tokenised into runs of letters, common Portuguese words except negations are removed, and the rest is hashed
into a fixed-size TF-IDF vector; a multinomial logistic regression learns the three labels from
it. The regularisation strength is chosen per dataset from a small grid by accuracy on a
validation share of the training reviews, so text with little signal gets a model that falls
back towards the most frequent label instead of fitting noise. Training and scoring are Spark ML
stages, so both run distributed over the review partitions and only the model coefficients
(classes x features) are held by the driver. Training uses at most about ``TRAINING_REVIEWS``
reviews, chosen by a hash. Reviews without text get the label that scored reviews without text
have most often.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from marketlake.sources.models import stored_model

# Label index of each sentiment, in a fixed order so models stay comparable across runs.
SENTIMENTS = ["negative", "neutral", "positive"]

# Regularisation strengths tried when training; the most accurate on the validation share wins.
REG_PARAMS = (0.03, 0.3)

# Training reads its reviews up to 100 times; more of them hardly improve a linear model.
TRAINING_REVIEWS = 100_000

# Common words that turn or strengthen an opinion, as in "não recomendo".
OPINION_WORDS = {"não", "nem", "nunca", "sem", "muito", "mais", "só"}


def _with_text(reviews: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("review_comment_title"), F.col("review_comment_message"))
    return reviews.withColumn("review_text", F.trim(text))


def _text(reviews: DataFrame) -> DataFrame:
    return _with_text(reviews).where(F.length("review_text") > 0)


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Clean reviews with a score and some text, with the sentiment's label index."""
    label = F.array_position(F.array(*[F.lit(s) for s in SENTIMENTS]), F.col("sentiment")) - 1
    return _text(reviews.where(F.col("review_score").isNotNull())).withColumn(
        "label", label.cast("double")
    )


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 0.01) -> Pipeline:
    """Tokenise, drop stop words, hash to TF-IDF and fit a multinomial logistic regression."""
    dropped = [word for word in StopWordsRemover.loadDefaultStopWords("portuguese")
               if word not in OPINION_WORDS]
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=r"[^\p{L}]+",
                           minTokenLength=2, toLowercase=True),
            StopWordsRemover(inputCol="tokens", outputCol="words",
                             stopWords=dropped),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(family="multinomial", maxIter=100, regParam=reg_param,
                               elasticNetParam=0.0),
        ]
    )


def train_text_sentiment(
    labelled: DataFrame,
    num_features: int = 1 << 16,
    reg_params=REG_PARAMS,
    validation_share: float = 0.2,
) -> PipelineModel:
    """Fit the pipeline on labelled reviews, choosing the regularisation strength.

    Each strength of ``reg_params`` is fitted on ``1 - validation_share`` of the reviews and
    scored by accuracy on the rest; the best is refitted on all of them. The review text and
    label are persisted (memory, spilling to disk) for the duration, so the fits do not re-read
    and re-clean the raw reviews.
    """
    data = labelled.select("review_text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reg_params = list(reg_params)
        pipeline = sentiment_pipeline(num_features, reg_params[0])
        if len(reg_params) == 1:
            return stored_model(data.sparkSession, pipeline.fit(data), "sentiment-model")
        regression = pipeline.getStages()[-1]
        search = TrainValidationSplit(
            estimator=pipeline,
            estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, reg_params).build(),
            evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
            trainRatio=1.0 - validation_share,
            parallelism=len(reg_params),
            seed=17,
        )
        return stored_model(data.sparkSession, search.fit(data).bestModel, "sentiment-model")
    finally:
        data.unpersist()


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` and its probability ``confidence`` to reviews with text."""
    scored = model.transform(_text(reviews))
    names = F.array(*[F.lit(s) for s in SENTIMENTS])
    return scored.withColumn(
        "predicted_sentiment", F.element_at(names, F.col("prediction").cast("int") + 1)
    ).withColumn("confidence", F.array_max(vector_to_array("probability")))


def training_sample(labelled: DataFrame, n_labelled: int,
                    most: int = TRAINING_REVIEWS) -> DataFrame:
    """About ``most`` of the ``n_labelled`` labelled reviews, the same ones in every run."""
    if n_labelled <= most:
        return labelled
    drawn = F.pmod(F.xxhash64("review_id", "review_text", F.lit("train")), F.lit(1_000_000))
    return labelled.where(drawn < 1_000_000 * most // n_labelled)


def _most_frequent(counts: dict[str, int]) -> tuple[str | None, float | None]:
    """The label with most reviews and its share; of equal ones the first in ``SENTIMENTS``."""
    total = sum(counts.values())
    if not total:
        return None, None
    label = max(SENTIMENTS, key=lambda name: counts.get(name, 0))
    return label, counts[label] / total


def label_missing_scores(reviews: DataFrame, **params) -> DataFrame:
    """Predicted sentiment of every clean review whose score is missing, with its ``confidence``.

    Where a review has text, the model trained on scored reviews with text labels it. All others get
    the most frequent label of scored reviews without text, or of all scored ones if there are none
    such, with its share as confidence. Without any scored review both columns are null.
    """
    scored = _with_text(reviews.where(F.col("review_score").isNotNull()))
    # At most two rows per sentiment.
    rows = scored.groupBy((F.length("review_text") > 0).alias("has_text"), "sentiment").count().collect()
    with_text = {row.sentiment: row["count"] for row in rows if row.has_text}
    without = {row.sentiment: row["count"] for row in rows if not row.has_text}
    label, share = _most_frequent(without or with_text)

    unscored = _with_text(reviews.where(F.col("review_score").isNull()))
    key = ["review_id", "order_id", "review_creation_date"]
    has_text = F.length("review_text") > 0 if with_text else F.lit(False)
    by_share = unscored.where(~has_text).select(
        *key, F.lit(label).cast("string").alias("predicted_sentiment"),
        F.lit(share).cast("double").alias("confidence"))
    if not with_text:
        return by_share
    sample = training_sample(labelled_reviews(reviews), sum(with_text.values()))
    model = train_text_sentiment(sample, **params)
    return predict_sentiment(model, unscored.where(has_text)).select(
        *key, "predicted_sentiment", "confidence").unionByName(by_share)


def held_out_accuracy(reviews: DataFrame, test_share: float = 0.2, **params) -> DataFrame:
    """Accuracy of the model on a held-out share of labelled reviews, next to the accuracy of
    always answering the most frequent training label.

    Reviews are assigned to the test share by a hash of the review id and text, so the split is
    the same in every run and on any number of partitions.
    """
    labelled = labelled_reviews(reviews)
    bucket = F.pmod(F.xxhash64("review_id", "review_text"), F.lit(1000))
    test = labelled.where(bucket < int(test_share * 1000))
    train = labelled.where(bucket >= int(test_share * 1000))
    model = train_text_sentiment(training_sample(train, train.count()), **params)
    # One label index, so reading it on the driver is bounded whatever the data size.
    majority = (
        train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    )
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_reviews"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
