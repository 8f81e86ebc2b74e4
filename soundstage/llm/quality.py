"""Quality scores from zstandard dictionaries trained on good and on bad text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from soundstage.llm.compression import fit, labelled_sample, score_texts, train_dictionaries

#: Bytes of a window; junk runs over whole lines, so a window may be long.
WINDOW = 512


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, chars: int = 65536) -> DataFrame:
    """`docs` with `score`: the probability that the whole text is of good quality.

    `labels` holds doc_id and quality (1 good, 0 bad) of the rows to learn from.
    The model is fitted on at most `per_class` texts of each class, `chars`
    characters each; every text is scored in full.  Null and empty texts get the
    score of an empty text; without labels every score is 0.5.
    """
    texts, quality = labelled_sample(docs, labels, "quality", per_class, chars)
    return score_texts(docs, fit(texts, quality, WINDOW, train_dictionaries))
