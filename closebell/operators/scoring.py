"""Scoring: which rows still need a score, and the classifier that gives it.

All classifiers share one output shape (``sentiment_label``, ``confidence``):

* `Lexicon` - the built-in lexicon classifier as a JVM expression,
  used by default and in tests; it checks the jobs, not a model's accuracy.
* `closebell.operators.fast_scorer` - a classifier trained on scored articles.
* `model_predictions` - any Python text classifier, run through an Arrow
  pandas UDF. Only the text crosses into Python; the model is built once per
  Python worker from a picklable factory and fed slices of `batch_size` texts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import LEXICON_NEGATIVE, LEXICON_POSITIVE
from closebell.functions.sentiment import lexicon_prediction, signed_score


class TextClassifier(Protocol):
    """Maps a list of texts to one ``(label, confidence)`` pair per text."""

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]: ...


class FrameClassifier(Protocol):
    """A classifier that Spark runs itself, without a Python model."""

    def add_predictions(self, df: DataFrame, text_col: str) -> DataFrame:
        """`df` with ``sentiment_label`` and ``confidence``."""


@dataclass(frozen=True)
class Lexicon:
    """The built-in lexicon classifier with word lists of its own."""

    positive: tuple[str, ...] = LEXICON_POSITIVE
    negative: tuple[str, ...] = LEXICON_NEGATIVE

    def add_predictions(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        pred = lexicon_prediction(F.col(text_col), self.positive, self.negative)
        labelled = df.withColumn("_pred", pred)
        return labelled.withColumns({"sentiment_label": F.col("_pred.label"), "confidence": F.col("_pred.score")}).drop("_pred")


# What the scoring jobs accept: a factory of a Python model, a classifier that Spark
# runs, or None for the lexicon with its default words.
AnyClassifier = Callable[[], TextClassifier] | FrameClassifier | None


class LexiconClassifier:
    """Python twin of the lexicon expression, for the model path and for tests."""

    def __init__(self, positive: tuple[str, ...] = LEXICON_POSITIVE, negative: tuple[str, ...] = LEXICON_NEGATIVE):
        self.positive = re.compile(r"(?<!\w)(?:" + "|".join(positive) + r")(?!\w)")
        self.negative = re.compile(r"(?<!\w)(?:" + "|".join(negative) + r")(?!\w)")

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        out = []
        for text in texts:
            lowered = (text or "").lower()
            p = len(self.positive.findall(lowered))
            n = len(self.negative.findall(lowered))
            label = "positive" if p > n else "negative" if n > p else "neutral"
            out.append((label, (max(p, n) + 1) / (p + n + 2)))
        return out


class TransformersClassifier:
    """A Hugging Face text-classification pipeline (for example a financial
    sentiment model), truncating each text to `max_length` tokens.

    The library is imported on the executors when the first batch arrives; it
    must be installed there and the weights reachable.
    """

    def __init__(self, model_name: str = "ProsusAI/finbert", max_length: int = 256, device: int | str = -1):
        from transformers import pipeline

        self._pipe = pipeline(
            "text-classification",
            model=model_name,
            tokenizer=model_name,
            truncation=True,
            max_length=max_length,
            device=device,
        )

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        preds = self._pipe(list(texts), batch_size=len(texts) or 1)
        return [(p.get("label", "") or "", float(p.get("score", 0.0) or 0.0)) for p in preds]


_WORKER_MODELS: dict[str, TextClassifier] = {}


def _worker_model(key: str, factory: Callable[[], TextClassifier]) -> TextClassifier:
    """The worker's model for a key, which is made with the UDF: tasks get new copies of the factory."""
    if key not in _WORKER_MODELS:
        _WORKER_MODELS[key] = factory()
    return _WORKER_MODELS[key]


def lexicon_predictions(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``sentiment_label`` and ``confidence`` from the lexicon expression."""
    return Lexicon().add_predictions(df, text_col)


def model_udf(factory: Callable[[], TextClassifier], batch_size: int = 32) -> Callable[[Column], Column]:
    """A pandas UDF ``text -> struct<label string, score double>`` around a model."""

    key = uuid.uuid4().hex

    @F.pandas_udf("label string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = _worker_model(key, factory)
        values = texts.fillna("").tolist()
        labels: list[str] = []
        scores: list[float] = []
        for i in range(0, len(values), batch_size):
            for label, score in model(values[i : i + batch_size]):
                labels.append("" if label is None else str(label))
                scores.append(0.0 if score is None else float(score))
        return pd.DataFrame({"label": labels, "score": scores})

    return predict


def model_predictions(
    df: DataFrame, factory: Callable[[], TextClassifier], text_col: str = "text", batch_size: int = 32
) -> DataFrame:
    """Add ``sentiment_label`` and ``confidence`` from a Python classifier."""
    from closebell.session import ship_package

    ship_package(df.sparkSession)
    pred = model_udf(factory, batch_size)(F.col(text_col))
    return df.withColumn("_pred", pred).withColumn("sentiment_label", F.col("_pred.label")).withColumn(
        "confidence", F.col("_pred.score")
    ).drop("_pred")


def predictions(
    df: DataFrame, classifier: AnyClassifier = None, text_col: str = "text", batch_size: int = 32
) -> DataFrame:
    """Add ``sentiment_label`` and ``confidence`` from any kind of classifier."""
    if classifier is None:
        classifier = Lexicon()
    if hasattr(classifier, "add_predictions"):
        return classifier.add_predictions(df, text_col)
    return model_predictions(df, classifier, text_col, batch_size)


def with_signed_score(df: DataFrame) -> DataFrame:
    return df.withColumn("sentiment_score", signed_score(F.col("sentiment_label"), F.col("confidence")))


def pending_rows(relevant: DataFrame, scored: DataFrame) -> DataFrame:
    """Relevant rows whose article_id has no stored score (keys are never null,
    so this anti join equals NOT IN)."""
    return relevant.join(scored.select("article_id"), "article_id", "left_anti")


SCORE_COLUMNS = ("article_id", "event_time_utc", "source", "subset", "sentiment_label", "sentiment_score")


def score_rows(
    pending: DataFrame, classifier: AnyClassifier = None, batch_size: int = 32, keep: Sequence[str] = ()
) -> DataFrame:
    """news_scored rows for pending raw rows: keys and metadata copied, the
    classifier's label verbatim and the signed score, then the columns in `keep`."""
    scored = with_signed_score(predictions(pending, classifier, "text", batch_size))
    return scored.select(*SCORE_COLUMNS, *keep)
