"""Text classification by compressed length.

Two zstandard dictionaries are built from labelled text: both hold the word
beginnings that all texts share, and each ends with those that its own class
uses far more often than the other.  A text is cut into windows of whole words;
the class whose dictionary compresses the windows better is the likelier one.
The differences in length, spread over the text, are calibrated into a
probability on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Differences in bytes from here on count alike.
CLIP = (-4, 7)


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries and calibration of one yes-or-no label."""

    positive: bytes
    negative: bytes
    window: int
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """The probability of the label for each text."""
        measure = _Measure(self.positive, self.negative, self.window)
        x = (np.array([measure(t) for t in texts]).reshape(len(texts), -1) - self.mean) / self.scale
        return _sigmoid(x @ np.array(self.weights[1:]) + self.weights[0])


class _Measure:
    """Turns a text into features of its windows' compressed lengths."""

    def __init__(self, positive: bytes, negative: bytes, window: int):
        parameters = zstandard.ZstdCompressionParameters(
            compression_level=3, window_log=16, hash_log=14, chain_log=14, search_log=5, min_match=5, target_length=1,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.window = window
        self.compress = []
        for content in (positive, negative):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(compression_params=parameters)
            self.compress.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=known).compress)

    def __call__(self, text: bytes) -> np.ndarray:
        windows = _windows(text, self.window)
        first, second = self.compress
        lengths = np.array([(len(first(w)), len(second(w)), len(w)) for w in windows], dtype=np.int64)
        gain = lengths[:, 1] - lengths[:, 0]
        spread = np.bincount(np.clip(gain, *CLIP) - CLIP[0], minlength=CLIP[1] - CLIP[0] + 1) / len(windows)
        size = max(1, int(lengths[:, 2].sum()))
        return np.concatenate((
            np.sqrt(spread),
            [gain.sum() / size, np.maximum(gain - 1, 0).sum() / size, lengths[:, 1].sum() / size, lengths[:, :2].min() / size ** 0.5],
        ))


def _windows(text: bytes, size: int) -> list[bytes]:
    """`text` in pieces of about `size` bytes, cut before a space where there is one."""
    out, start = [], 0
    text = b" " + text
    while start < len(text):
        end = start + size
        if end < len(text):
            cut = text.rfind(b" ", start + 1, end)
            end = cut if cut > 0 else end
        out.append(text[start:end])
        start = end
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _beginnings(texts: Sequence[bytes]) -> Counter:
    """In how many texts each beginning of a word occurs, with the space before it."""
    found: Counter = Counter()
    for text in texts:
        found.update({(b" " + w)[:k] for w in set(text.split()) for k in range(5, min(len(w) + 1, 14) + 1)})
    return found


def build_dictionaries(positive: Sequence[bytes], negative: Sequence[bytes], share: float = 0.02, ratio: float = 20, size: int = 4096) -> tuple[bytes, bytes]:
    """Dictionary contents for two classes of text.

    A class's own beginnings occur in at least `share` of its texts and at least
    `ratio` times as often as in the other class; the most frequent come last,
    where references to them are shortest.
    """
    counts = [_beginnings(positive), _beginnings(negative)]
    sizes = [max(1, len(positive)), max(1, len(negative))]
    own: list[list[bytes]] = []
    for k in (0, 1):
        here, there = counts[k], counts[1 - k]
        keep = {s: n for s, n in here.items() if n >= max(3, share * sizes[k]) and n / sizes[k] >= ratio * (there[s] + 1) / sizes[1 - k]}
        longer: Counter = Counter()
        for s, n in keep.items():
            longer[s[:-1]] = max(longer[s[:-1]], n)
        own.append(sorted((s for s, n in keep.items() if longer[s] < 0.9 * n), key=lambda s: (keep[s], s)))
    special = set(own[0]) | set(own[1])
    both = sorted((counts[0] + counts[1]).items(), key=lambda x: (-x[1], x[0]))[:400]
    shared = b"".join(s for s, _ in reversed(both) if s not in special)[-size:]
    ends = [b"".join(s)[-size:] for s in own]
    width = max(map(len, ends))
    return tuple(b"\0" * 8 + shared + e.rjust(width, b"\0") for e in ends)


def train_dictionaries(positive: Sequence[bytes], negative: Sequence[bytes], size: int = 16384, sample: int = 1024) -> tuple[bytes, bytes]:
    """Dictionaries that zstandard trains on each class: frequent content and the statistics of its letters.

    A class too small to train on gives its latest text as plain content.
    """
    out = []
    for texts in (positive, negative):
        samples = [w for t in texts for w in _windows(t, sample)]
        try:
            out.append(zstandard.train_dictionary(size, samples, level=3).as_bytes())
        except zstandard.ZstdError:
            out.append(b"\0" * 8 + b"".join(samples)[-size:])
    return out[0], out[1]


def fit(texts: Sequence[bytes], labels: Sequence[int], window: int, build: Callable = build_dictionaries) -> CompressionModel:
    """Build dictionaries on two of every three texts and calibrate on the others.

    With fewer than two texts of either class the score is the constant share of
    the label.
    """
    y = np.asarray(labels, dtype=float)
    order = np.arange(len(texts))
    used = order % 3 != 0
    positive = sorted({texts[i] for i in order[used & (y == 1)]})
    negative = sorted({texts[i] for i in order[used & (y == 0)]})
    first, second = build(positive, negative)
    measure = _Measure(first, second, window)
    rest = order[~used] if len(set(y[~used])) == 2 else order
    if len(set(y[rest])) < 2:
        base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        k = len(measure(b""))
        return CompressionModel(first, second, window, (0.0,) * k, (1.0,) * k, (base, *(0.0,) * k))
    x = np.array([measure(texts[i]) for i in rest])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    weights = _logistic((x - mean) / scale, y[rest])
    return CompressionModel(first, second, window, tuple(mean), tuple(scale), tuple(weights))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 60) -> np.ndarray:
    """Weights, the intercept first, of a logistic regression by Newton's method."""
    x = np.column_stack((np.ones(len(x)), x))
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, chars: int) -> tuple[list[bytes], list[int]]:
    """At most `per_class` labelled texts of each class, for fitting only.

    `labels` holds doc_id and a 0/1 column `label`; rows with a null there are
    left out.  The choice follows a hash of doc_id.  At most `chars` characters
    of a chosen text are read; scoring reads whole texts.
    """
    chosen = []
    for value in (0, 1):
        rows = labels.where(F.col(label) == value).select(F.col("doc_id").alias("chosen_id"), F.lit(value).alias("chosen_label")).distinct()
        chosen.append(rows.orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(per_class))
    chosen = chosen[0].unionByName(chosen[1])
    # At most 2 * per_class rows of two numbers: a proven bound for the broadcast.
    rows = (
        docs.select("doc_id", "text").where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
        .select("doc_id", F.substring("text", 1, chars).alias("text"), "chosen_label")
        .collect()
    )
    rows.sort(key=lambda r: (hash((r.doc_id, 7)), r.doc_id, r.text, r.chosen_label))
    return [r.text.encode() for r in rows], [r.chosen_label for r in rows]


def score_texts(docs: DataFrame, model: CompressionModel, column: str = "score") -> DataFrame:
    """`docs` with the probability of the model's label for each whole text; null counts as empty.

    An existing column of that name, in any case, is replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == column.lower()])
    schema = docs.select("*", F.lit(0.0).alias(column)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts), pa.float64())], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, schema)
