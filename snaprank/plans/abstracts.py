"""Topic classification of research abstracts with Spark ML.

Labelled abstracts are split 80/20 by a hash of their id and a seed (the
same split for any partitioning or rerun).  A pipeline of tokenizer,
hashed term frequencies, IDF and multinomial logistic regression is fitted
on the training part with Spark's distributed optimiser, checked on the
held-out part, and used to predict every unlabelled test abstract.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.sinks import write_csv
from snaprank.sources.tables import Tables

DEFAULT_SEED = 42
TRAIN_PERCENT = 80
WORD_PATTERN = r"[a-zA-Z]+(?:[-'][a-zA-Z]+)?"


def labelled(abstracts: DataFrame) -> DataFrame:
    return abstracts.where((F.col("split") == "train") & F.col("label").isNotNull())


def part_of(seed: int = DEFAULT_SEED, train_percent: int = TRAIN_PERCENT) -> F.Column:
    """'train' or 'valid' from a hash of (abstract_id, seed): the same answer
    for a row wherever and whenever it is computed."""
    bucket = F.pmod(F.xxhash64(F.col("abstract_id"), F.lit(seed)), F.lit(100))
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("valid"))


def split_parts(abstracts: DataFrame, seed: int = DEFAULT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """'train' or 'valid' per labelled abstract."""
    return labelled(abstracts).select("abstract_id", part_of(seed, train_percent).alias("part"))


def onehot_labels(abstracts: DataFrame) -> DataFrame:
    """One int column per label value (1 for the abstract's label, else 0).

    The label set is a small fixed set of topics; it is read once to name
    the columns, then every row is encoded where it is, without a shuffle.
    """
    rows = abstracts.where(F.col("label").isNotNull())
    names = sorted(r[0] for r in rows.select("label").distinct().collect())
    return rows.select("abstract_id", *[(F.col("label") == n).cast("int").alias(n) for n in names])


def classifier_pipeline(num_features: int = 1 << 16, reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
        RegexTokenizer(inputCol="abstract", outputCol="words", pattern=WORD_PATTERN, gaps=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=max_iter),
    ])


def fit(abstracts: DataFrame, seed: int = DEFAULT_SEED) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Model fitted on the training part; returns (model, train rows, validation rows)."""
    rows = labelled(abstracts).withColumn("part", part_of(seed))
    train = rows.where(F.col("part") == "train")
    valid = rows.where(F.col("part") == "valid")
    return classifier_pipeline().fit(train), train, valid


def predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predicted label and its probability for each row of `df`."""
    labels = model.stages[0].labels
    scored = model.transform(df.withColumn("label", F.coalesce(F.col("label"), F.lit(labels[0]))))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    probs = vector_to_array("probability")
    return to_label.transform(scored).select(
        "*", F.array_max(probs).alias("score"), probs.alias("probs"))


def predict_test_set(abstracts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    model, _, _ = fit(abstracts, seed)
    test = abstracts.where(F.col("split") == "test").withColumn("label", F.lit(None).cast("string"))
    return predictions(model, test).select("abstract_id", "predicted", "score")


def validation_report(abstracts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Validation accuracy, majority-class share and mean log loss."""
    model, train, valid = fit(abstracts, seed)
    labels = model.stages[0].labels
    majority = train.groupBy("label").count().select(F.max("count") / F.sum("count")).scalar()
    scored = predictions(model, valid)
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label"))
    p_true = F.when(idx > 0, F.element_at("probs", idx.cast("int"))).otherwise(F.lit(0.0))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("log_loss"),
    ).select("rows", "accuracy", majority.cast("double").alias("majority"), "log_loss")


def write_predictions(preds: DataFrame, path: str) -> None:
    write_csv(preds, path)


# ---------------------------------------------------------------- jobs


def abstract_train_valid_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible 80/20 split of the labelled abstracts."""
    return split_parts(Tables(spark, base_dir).abstracts, seed)


def abstract_label_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot label columns of the labelled abstracts."""
    return onehot_labels(Tables(spark, base_dir).abstracts)


def abstract_topic_classifier(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predicted topic and confidence for every test abstract."""
    return predict_test_set(Tables(spark, base_dir).abstracts, seed)


def abstract_classifier_accuracy(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out accuracy and log loss of the topic classifier."""
    return validation_report(Tables(spark, base_dir).abstracts, seed)


ABSTRACT_LABEL_ONEHOT_SQL = """
SELECT abstract_id,
       (label = 'astro')::INTEGER AS astro, (label = 'bio')::INTEGER AS bio, (label = 'chem')::INTEGER AS chem,
       (label = 'econ')::INTEGER AS econ, (label = 'geo')::INTEGER AS geo, (label = 'ling')::INTEGER AS ling
FROM abstracts WHERE label IS NOT NULL
"""
