"""A bag-of-words naive Bayes classifier for short texts.

The model is a table with one row per co-occurring word and label. Texts are scored by joining
against it, so neither the labels nor the vocabulary need to fit on one machine.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.text import normalize_text
from lakeprep.operators.joins import lookup, semi_join
from lakeprep.operators.windows import with_group_aggregates
from lakeprep.sources.scratch import materialize

SMOOTHING = 0.5


@dataclass(frozen=True)
class TextClassifier:
    """A text classifier that ignores case, accents, whitespace and word order.

    A text's candidate labels are those seen in training with any of its words. If there are none,
    it falls back to the majority label (``commonest``), with its prior (``share``) as confidence.
    """

    evidence: DataFrame
    commonest: str | None
    share: float | None

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit the classifier to the rows that have both a ``text`` and a ``label``."""
        train_df = df.select("text", "label").dropna()
        words_df = train_df.select("label", F.explode(_words()).alias("word"))
        words_df = materialize(words_df.groupBy("word", "label").count())
        priors_df = materialize(
            train_df.groupBy("label").agg(F.count("*").alias("examples"))
        )
        vocab_size = words_df.agg(F.count_distinct("word")).scalar()
        label_stats_df = (
            words_df.groupBy("label")
            .agg(F.sum("count").alias("size"))
            .join(priors_df, "label")
        )
        evidence_df = lookup(words_df, label_stats_df, ["label"]).select(
            "word",
            "label",
            F.log("examples").alias("prior"),
            F.log(SMOOTHING / (F.col("size") + SMOOTHING * vocab_size)).alias(
                "if_unseen"
            ),
            F.log1p(F.col("count") / SMOOTHING).alias("gain"),
        )
        fallback_df = priors_df.selectExpr(
            "min_by(label, struct(-examples, label))", "max(examples) / sum(examples)"
        )
        return cls(materialize(evidence_df), *fallback_df.first())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``confidence`` of each ``text``, where available."""
        tokenized_df = df.withColumn("_words", _words())
        words_df = (
            tokenized_df.select("_words")
            .distinct()
            .withColumn("word", F.explode("_words"))
        )
        in_vocab_df = semi_join(words_df, self.evidence, ["word"])
        in_vocab_df = with_group_aggregates(
            in_vocab_df, ["_words"], n_known=F.count("*")
        )
        # Round so that floating-point summation order does not break ties between labels.
        score = F.expr(
            "round(max(prior + n_known * if_unseen) + sum(gain), 9) AS score"
        )
        scores_df = (
            lookup(in_vocab_df, self.evidence, ["word"])
            .groupBy("_words", "label")
            .agg(score)
        )
        predictions = with_group_aggregates(
            scores_df, ["_words"], best=F.max("score")
        ).groupBy("_words")
        predictions = predictions.agg(
            F.expr("min(label) FILTER (WHERE score = best) AS predicted"),
            F.expr("1 / sum(exp(score - best)) AS confidence"),
        )
        return lookup(tokenized_df, predictions, ["_words"]).select(
            *df.columns,
            F.coalesce("predicted", F.lit(self.commonest)).alias("predicted"),
            F.coalesce("confidence", F.lit(self.share)).alias("confidence"),
        )

    def accuracy(self, df: DataFrame) -> float | None:
        """Return the accuracy on rows with a ``label``, or None if there are none."""
        return self.predict(df).agg(F.expr("avg(int(predicted = label))")).first()[0]


def _words() -> Column:
    words = F.split(F.coalesce(normalize_text("text"), F.lit("")), r"[^\p{L}\p{N}]+")
    return F.sort_array(F.array_distinct(words))
