"""A text sentiment classifier learned from the human labels with Spark ML.

Features come from the text only: lower-cased word tokens and word pairs,
hashed into a fixed-size vector and weighted by inverse document frequency,
then a multinomial logistic regression.  Hashing keeps the model's size
independent of the vocabulary, and every stage trains as a distributed job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.operators.layout import spread_for_cpu
from chirpwork.sources.sinks import reliable_checkpoint

# Posts whose id leaves this remainder modulo 5 are held out for testing.
HOLDOUT_MODULUS = 5
WORD_PATTERN = r"[\p{L}\p{N}]+(?:['’][\p{L}]+)?"


def is_holdout(tweet_id: F.Column) -> F.Column:
    return F.pmod(tweet_id, F.lit(HOLDOUT_MODULUS)) == F.lit(0)


def labelled_posts(gold: DataFrame, posts: DataFrame) -> DataFrame:
    """(tweet_id, text, gold_label) for gold posts with a non-empty text."""
    usable = posts.filter(F.col("text").isNotNull() & (F.trim("text") != F.lit(""))).select("tweet_id", "text")
    return gold.join(usable, "tweet_id")


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 0.02, max_iter: int = 100) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    joined = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    label = StringIndexer(inputCol="gold_label", outputCol="_label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        family="multinomial",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
    )
    return Pipeline(stages=[tokens, pairs, joined, tf, idf, label, lr])


def train_sentiment_model(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on (text, gold_label) rows."""
    return sentiment_pipeline().fit(training)


def predict_labels(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(tweet_id, predicted_label) for every post with a non-empty text."""
    usable = posts.filter(F.col("text").isNotNull() & (F.trim("text") != F.lit(""))).select("tweet_id", "text")
    scored = model.transform(spread_for_cpu(usable))
    labels = model.stages[-2].labels
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_label", labels=labels)
    return to_label.transform(scored).select("tweet_id", "predicted_label")


def sentiment_classifier(gold: DataFrame, posts: DataFrame) -> DataFrame:
    """Train on labelled posts outside the holdout, then label every post.

    The labelled posts are stored once, as fitting reads them many times.
    """
    training = reliable_checkpoint(labelled_posts(gold, posts).filter(~is_holdout(F.col("tweet_id"))))
    model = train_sentiment_model(training)
    return predict_labels(model, posts)
