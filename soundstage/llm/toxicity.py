"""Toxicity from compressed lengths under a toxic and an ordinary dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundstage.llm.compression import fit, labelled_sample, score_texts

#: Bytes of a window: short, as a text may hold a single insult.
WINDOW = 64
#: Labelled texts of each class to learn from, and characters read of each.
PER_CLASS, CHARS = 4000, 65536
#: From this score on a text counts as toxic.
THRESHOLD = 0.7


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, chars: int = CHARS) -> DataFrame:
    """`docs` with `score`: the probability that the whole text is toxic.

    `labels` holds doc_id and toxic (1 or 0) of the rows to learn from.  The
    model is fitted on at most `per_class` texts of each class, `chars`
    characters each; every text is scored in full.  Null and empty texts get the
    score of an empty text; without labels every score is 0.5.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", per_class, chars)
    return score_texts(docs, fit(texts, toxic, WINDOW))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with their own columns."""
    texts, toxic = labelled_sample(docs, labels, "toxic", PER_CLASS, CHARS)
    scored = score_texts(docs, fit(texts, toxic, WINDOW), "__toxicity")
    return scored.where(F.col("__toxicity") < threshold).select(*docs.columns)
