"""Rules that decide which documents are good enough to train on.

Fixed rules look at a text's length and repetition.  A learned one is a logistic regression over hashed
word and character n-grams, fitted on labelled rows and calibrated into a
probability on others, which is then held against a fixed threshold.  Texts are scored whole,
in Arrow batches, with array operations over all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundstage.llm.text import mix, prefix_hashes, span_hashes, steps, utf8, word_hashes, word_spans

#: Hashed features: half of them for words and pairs of words, half for three characters in a row.
FEATURES = 1 << 18
MIN_WORDS, MAX_REPEATED, THRESHOLD = 50, 0.5, 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words, characters in words, symbols, lines with a word that
    repeat an earlier line, and words within three-word windows that occur again."""
    data, offsets = utf8(column)
    start, end, words = word_spans(data, offsets)
    n = np.diff(words)
    spans = prefix_hashes(data)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    in_words = np.concatenate(([0], np.cumsum(characters[end] - characters[start])))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))

    breaks = np.flatnonzero(data == 10)
    text = np.arange(len(column))
    from_ = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    owner = np.sort(np.concatenate((text, np.searchsorted(offsets, breaks, side="right") - 1)), kind="stable")
    to = np.append(from_[1:], len(data))
    to = np.where(np.append(owner[1:], len(column)) == owner, to - 1, to)  # without the line break itself
    filled = np.searchsorted(start, to) > np.searchsorted(start, from_)
    lines, owner = span_hashes(spans, from_[filled], to[filled]), owner[filled]
    first = np.unique(mix(lines + owner.astype(np.uint64) * _STEP), return_index=True)[1]
    repeated = np.bincount(owner, minlength=len(column)) - np.bincount(owner[first], minlength=len(column))

    word = span_hashes(spans, start, end)
    of = np.repeat(text, n)
    window = np.flatnonzero(of[2:] == of[:-2]) if len(word) > 2 else np.zeros(0, np.int64)
    three = mix(mix(word[window] * _STEP + word[window + 1]) * _STEP + word[window + 2])
    _, back, count = np.unique(mix(three + of[window].astype(np.uint64) * _STEP), return_inverse=True, return_counts=True)
    again = window[count[back] > 1]
    inside = np.zeros(len(word), dtype=bool)
    for k in range(3):
        inside[again + k] = True
    values = (
        n, in_words[words[1:]] - in_words[words[:-1]], symbols[offsets[1:]] - symbols[offsets[:-1]],
        repeated, np.bincount(of[inside], minlength=len(column)),
    )
    return dict(zip(MEASURES, values))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts, each one's weight, and where each text's begin.

    The words of a text weigh 1 together, and so do its characters."""
    half = np.uint64(FEATURES // 2 - 1)
    words, offsets = word_hashes(column)
    n = np.diff(offsets)
    of = np.repeat(np.arange(len(column)), n)
    pair = np.flatnonzero(of[1:] == of[:-1]) if len(words) else np.zeros(0, np.int64)
    texts = [t or "" for t in column.to_pylist()]
    letters = np.frombuffer("".join(texts).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    size = np.array([len(t.lower()) for t in texts], dtype=np.int64)
    whose = np.repeat(np.arange(len(column)), size)
    gram = np.flatnonzero(whose[2:] == whose[:-2]) if len(letters) > 2 else np.zeros(0, np.int64)
    key = np.concatenate((
        words & half, mix(words[pair] * _STEP + words[pair + 1]) & half,
        (mix((letters[gram] << np.uint64(42)) + (letters[gram + 1] << np.uint64(21)) + letters[gram + 2]) & half) + half + np.uint64(1),
    )).astype(np.int64)
    of = np.concatenate((of, of[pair], whose[gram]))
    weight = np.concatenate(((1 / np.maximum(2 * n - 1, 1))[of[: len(words) + len(pair)]], (1 / np.maximum(size - 2, 1))[whose[gram]]))
    order = np.argsort(of, kind="stable")
    return key[order], weight[order], np.searchsorted(of[order], np.arange(len(column) + 1))


def _sum(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[edges[1:]] - total[edges[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed n-grams, and the line that turns their sum into log odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        key, weight, edges = features(column)
        return _sigmoid(self.slope * _sum(self.weights[key] * weight, edges) + self.intercept)


def _regression(key: np.ndarray, weight: np.ndarray, edges: np.ndarray, y: np.ndarray, size: int, ridge: float) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic regression, by Newton's method
    with conjugate gradients; the texts' features are given as for `features`."""
    of = np.repeat(np.arange(len(y)), np.diff(edges))

    def forward(w: np.ndarray) -> np.ndarray:
        return _sum(w[key] * weight, edges) + w[-1]

    def back(r: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(key, weights=weight * r[of], minlength=size), r.sum())

    w = np.zeros(size + 1)
    penalty = np.append(np.full(size, ridge), 1e-6)
    for _ in range(12):
        p = _sigmoid(forward(w))
        gradient = back(y - p) - penalty * w
        curve = p * (1 - p) + 1e-6
        step, r = np.zeros_like(w), gradient
        d, rr = r, r @ r
        for _ in range(15):
            a = back(curve * forward(d)) + penalty * d
            t = rr / (d @ a)
            step, r = step + t * d, r - t * a
            rr, last = r @ r, rr
            if rr < 1e-6 * (gradient @ gradient):
                break
            d = r + rr / last * d
        w += step
        if np.abs(step).max() < 1e-3 * np.abs(w).max():
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Learn from at most `per_class` labelled texts of each class, chosen by a hash of doc_id.

    `labels` has doc_id and quality (1 good, 0 bad, null: not used).  Every fourth chosen text only
    calibrates.  With fewer than eight texts of either class, the score is the share of good ones.
    """
    chosen = []
    for value in (0, 1):
        rows = labels.where(F.col("quality") == value).select(F.col("doc_id").alias("chosen_id"), F.lit(value).alias("good")).distinct()
        chosen.append(rows.orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(per_class))
    # At most 2 * per_class rows of two numbers: a proven bound for the broadcast.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen_id")).select("doc_id", "good", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            key, weight, edges = features(batch.column("text"))
            rows = []
            for low, high in zip(edges[:-1], edges[1:]):
                own, at = np.unique(key[low:high], return_inverse=True)
                rows.append((own.astype(np.int32).tobytes(), np.bincount(at, weights=weight[low:high]).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("good"), *(pa.array(x, pa.binary()) for x in zip(*rows))],
                names=["doc_id", "good", "key", "weight"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(run, f"doc_id {kind}, good int, key binary, weight binary").collect()
    rows.sort(key=lambda r: (hash((r.doc_id, 11)), bytes(r.key), r.good))
    y = np.array([r.good for r in rows], dtype=float)
    if min(y.sum(), len(y) - y.sum()) < 8:
        return QualityModel(np.zeros(FEATURES), 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))

    def table(part: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        some = [rows[i] for i in part]
        keys = [np.frombuffer(r.key, np.int32) for r in some]
        weights = [np.frombuffer(r.weight, np.float32) for r in some]
        return np.concatenate(keys), np.concatenate(weights).astype(float), np.cumsum([0] + [len(k) for k in keys])

    held = np.arange(len(rows)) % 4 == 0
    learn, rest = np.flatnonzero(~held), np.flatnonzero(held)
    weights, _ = _regression(*table(learn), y[learn], FEATURES, ridge=1e-3)
    key, weight, edges = table(rest)
    margin = _sum(weights[key] * weight, edges)
    scale = margin.std() + 1e-9
    slope, intercept = _regression(np.zeros(len(margin), np.int64), margin / scale, np.arange(len(margin) + 1), y[rest], 1, ridge=0.5)
    return QualityModel(weights, float(slope[0]) / scale, intercept)


def apply_rules(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`docs` with the measures of each whole text, `score`, `base_failed` and `kept`.

    The fixed rules fail a text of fewer than 50 words, or one where more than half of
    the words lie in repeated three-word windows.  A text is kept if it passes them and its score is 0.5
    or more.  A null text counts as empty and fails.  Existing columns of these names, in any
    case, are replaced; repeated rows are judged each.
    """
    new = {**dict.fromkeys(MEASURES, "long"), "score": "double", "base_failed": "boolean", "kept": "boolean"}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in new])
    schema = docs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in new.items()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = measures(batch.column("text"))
            score = model.scores(batch.column("text"))
            n, repeated = found["n_words"], found["n_repeat_words"]
            failed = (n < MIN_WORDS) | (repeated > MAX_REPEATED * n)
            columns = [*(found[m].astype(np.int64) for m in MEASURES), score, failed, ~failed & (score >= THRESHOLD)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], names=schema.names)

    return docs.mapInArrow(run, schema)
