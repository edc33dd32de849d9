"""A fast sentiment classifier, trained on articles that a slower one has scored.

Words are counted in hashed buckets, and a multinomial logistic regression learns which
of them speak for a label. Training reads the articles where they lie: each iteration
adds up the gradients of all partitions, and only the coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.versions import current_version, new_folder, put_in_force
from closebell.sources.workspace import ensure_checkpoint_dir

WORD_BUCKETS = 1 << 16


def text_words(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1))


class FastScorer:
    """A trained model that the scoring jobs accept as a classifier."""

    def __init__(self, model: PipelineModel):
        self.model = model

    def add_predictions(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        labels, hashed, regression = self.model.stages
        found = regression.transform(hashed.transform(df.withColumn("_words", text_words(F.col(text_col)))))
        names = F.lit(labels.labels).cast("array<string>")
        return found.withColumns(
            {
                "sentiment_label": F.element_at(names, F.col("_predicted").cast("int") + 1),
                "confidence": F.array_max(vector_to_array("_chances")),
            }
        ).drop("_words", "_counts", "_raw", "_chances", "_predicted")


def train_fast_scorer(labelled: DataFrame, text_col: str = "text", label_col: str = "sentiment_label") -> FastScorer:
    """Learn `label_col` from `text_col`; rows without a label are left out.

    An L1 penalty keeps the few words that matter. At least one labelled row is needed.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        text_words(F.col(text_col)).alias("_words"), F.col(label_col).alias("_label")
    )
    # ties between labels are broken by name, so that a rerun numbers them alike
    labels = StringIndexer(inputCol="_label", outputCol="_target", stringOrderType="frequencyDesc").fit(rows)
    hashed = HashingTF(numFeatures=WORD_BUCKETS, inputCol="_words", outputCol="_counts")
    counted = hashed.transform(labels.transform(rows)).select("_counts", "_target").checkpoint()
    regression = LogisticRegression(
        featuresCol="_counts", labelCol="_target", predictionCol="_predicted", probabilityCol="_chances", rawPredictionCol="_raw",
        family="multinomial", regParam=0.002, elasticNetParam=1.0, maxIter=100,
    )
    return FastScorer(PipelineModel([labels, hashed, regression.fit(counted)]))


def save_scorer(spark: SparkSession, scorer: FastScorer, path: str) -> None:
    """Store the classifier as the newest version at `path`."""
    folder = new_folder(path)
    scorer.model.save(folder)
    put_in_force(spark, path, folder)


def load_scorer(spark: SparkSession, path: str) -> FastScorer:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no classifier is stored at {path}")
    return FastScorer(PipelineModel.load(version.folder))


def prediction_report(predicted: DataFrame) -> DataFrame:
    """Per known label: how many predictions are right and how many are wrong."""
    right = F.col("predicted_label") == F.col("sentiment_label")
    return (
        predicted.groupBy("sentiment_label")
        .agg(F.count_if(right).alias("right"), F.count_if(~right).alias("wrong"))
        .orderBy("sentiment_label")
    )
