"""Category prediction for listings under unmapped menu labels.

A multinomial Naive Bayes model (Spark ML) learns the English category from
word unigrams and bigrams of product names of mapped listings; listings whose
menu link has no mapped label get a predicted category. Training is one
aggregation pass over the labelled rows, and scoring is a map-side
projection, so both scale with the listings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import utrim

# Hashed unigram and bigram features; the model (labels x features) is
# broadcast for scoring, so the space is kept moderate.
FEATURES = 1 << 17


def category_model_pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\s+", toLowercase=True)
    bi = NGram(n=2, inputCol="words", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES)
    idx = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[tok, bi, both, tf, idx, nb])


def predict_categories(labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Train on labelled listings whose id does not end in 0; predict the
    held-out ones (id ending in 0) and the unlabelled targets.

    `labelled` has listing columns, `name` and `label`; `targets` the same
    without a label.
    """
    cols = ["chain", "run_id", "store_id", "link", "page", "pos", "name"]
    text = F.coalesce(F.col("name"), F.lit(""))
    holdout_flag = utrim("id").endswith("0")
    lab = labelled.withColumn("text", text).withColumn("_holdout", F.coalesce(holdout_flag, F.lit(False)))
    train = lab.filter(~F.col("_holdout"))
    model = category_model_pipeline().fit(train)
    labels = model.stages[4].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored_in = lab.filter("_holdout").select(*cols, "label", "text").unionByName(
        targets.withColumn("text", text).select(*cols, F.lit(None).cast("string").alias("label"), "text")
    )
    # Score with the feature and model stages only: targets carry no label.
    feats = scored_in
    for stage in model.stages[:4]:
        feats = stage.transform(feats)
    pred = to_label.transform(model.stages[5].transform(feats))
    return pred.select(*cols, "label", "predicted")
