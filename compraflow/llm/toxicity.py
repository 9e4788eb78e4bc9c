"""Toxicity scores from the compression distance to toxic and to ordinary text.

Two Zstandard dictionaries are trained, one on the words that only toxic training texts
use and one on those that only ordinary ones use; both also hold a common part. Each
word of a text is a window: it is compressed with either dictionary, and the bytes that
the toxic one saves tell how toxic it is. The thresholds on those savings are calibrated
on the training texts, which gives a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Training takes at most so many texts of each class, none longer than MAX_TRAINING_CHARS.
TOXIC_TEXTS, ORDINARY_TEXTS = 2000, 4000
MAX_TRAINING_CHARS = 20_000
COMMON_BYTES, CLASS_BYTES = 8192, 1024
# A class's own words are used by so many and by such a share of the smaller class's texts.
MIN_TEXTS, MIN_SHARE = 3, 0.01
WINDOW_BYTES = 64
REMEMBERED_WINDOWS = 500_000
# Savings, in bytes, at which a window counts as toxic.
THRESHOLDS = (3, 5, 7, 9, 12)
SHARED_BYTES = 4

_MARKS = b".,;:!?\"()[]{}*#$%&|<>\n\t\r\v\f"
_SPACED = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def windows(text: bytes) -> list[bytes]:
    """The words of a text in lower case without marks; longer strings are cut into windows."""
    words = text.lower().translate(_SPACED).split()
    if max(map(len, words), default=0) <= WINDOW_BYTES:
        return words
    return [w[k : k + WINDOW_BYTES] for w in words for k in range(0, len(w), WINDOW_BYTES)]


_SECOND = bytes((i * 167 + 89) % 256 for i in range(256))


def _wide(text: bytes) -> bytes:
    """The text with two bytes for each, so that even a match of a short word saves some."""
    out = bytearray(2 * len(text))
    out[::2], out[1::2] = text, text.translate(_SECOND)
    return bytes(out)


class Savings(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by window; worked out once for each."""

    def __init__(self, common: bytes, toxic: bytes, ordinary: bytes):
        super().__init__()
        self._toxic, self._ordinary = (self._compressor(_wide(own + common)) for own in (toxic, ordinary))
        # A short window is stored as it is; after text that the common part covers it is compressed.
        self._before = common[-216:-200] + b" "
        self._own = {own[i : i + SHARED_BYTES] for own in (toxic, ordinary) for i in range(len(own) - SHARED_BYTES + 1)}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters(
            window_log=15, hash_log=13, chain_log=14, search_log=5, min_match=3, target_length=64,
            strategy=zstandard.STRATEGY_BTULTRA2, write_content_size=0, write_dict_id=0,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)

    def __missing__(self, window: bytes) -> int:
        spaced = b" " + window + b" "
        saved = 0
        # Without a string of some length from either class's own part, both compress alike.
        if any(spaced[i : i + SHARED_BYTES] in self._own for i in range(len(spaced) - SHARED_BYTES + 1)):
            text = _wide(self._before + spaced)
            saved = len(self._ordinary.compress(text)) - len(self._toxic.compress(text))
        if len(self) > REMEMBERED_WINDOWS:
            self.clear()
        self[window] = saved
        return saved


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries' parts and the weights of the calibrated thresholds."""

    common: bytes
    toxic: bytes
    ordinary: bytes
    center: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()

    def savings(self) -> Savings:
        return Savings(self.common, self.toxic, self.ordinary)

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - np.array(self.center)) / np.array(self.scale)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights[1:]) + self.weights[0], -30, 30)))


def text_features(text: bytes, savings: Savings) -> list[float]:
    """How many of a text's windows pass each threshold, as a logarithm and as a share, and their mean saving."""
    saved = np.array([savings[w] for w in windows(text)] or [0])
    passing = [(saved >= t).sum() for t in THRESHOLDS]
    return [*np.log1p(passing), *(10 * np.sqrt(np.array(passing) / len(saved))), float(np.clip(saved.mean(), -1, 1)), float(np.clip(saved, 0, None).mean())]


def _calibrated(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant first."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _dictionary(size: int, samples: Sequence[bytes]) -> bytes:
    """A trained dictionary; too few samples to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(size, list(samples)).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _dictionaries(texts: list[list[bytes]], toxic: np.ndarray) -> ToxicityModel:
    """Dictionaries from the common text and from the words that MIN_TEXTS texts of one class use and none of the other."""
    used = [Counter(w for t, y in zip(texts, toxic, strict=True) if y == kind for w in set(t)) for kind in (0, 1)]

    def own(kind: int) -> bytes:
        least = max(MIN_TEXTS, MIN_SHARE * min(np.bincount(toxic)))
        words = {w: n * len(w) for w, n in used[kind].items() if n >= least and w not in used[1 - kind]}
        # The words that cover most text stand last, where matches cost least, and are kept if not all fit.
        return b" ".join([b"", *sorted(words, key=lambda w: (words[w], w)), b""])[-CLASS_BYTES:]

    common = [b" ".join(t)[:4000] for t, y in zip(texts, toxic, strict=True) if not y]
    return ToxicityModel(_dictionary(COMMON_BYTES, common), own(1), own(0))


def train(texts: Sequence[bytes], toxic: Sequence[int]) -> ToxicityModel:
    """Fit the dictionaries and calibrate the thresholds.

    Each half of the texts is measured with dictionaries from the other half, so that the
    thresholds are calibrated on texts that the dictionaries have not seen. Without texts of
    both classes there is nothing to compare: every score is then 1 if all are toxic, else 0.
    """
    y = np.array(toxic, int)
    if len(set(toxic)) < 2:
        n = 2 * len(THRESHOLDS) + 2
        return ToxicityModel(b"", b"", b"", (0.0,) * n, (1.0,) * n, (30.0 if y.any() else -30.0, *[0.0] * n))
    words, features = [windows(t) for t in texts], np.zeros((len(y), 2 * len(THRESHOLDS) + 2))
    half = np.zeros(len(y), int)
    for kind in (0, 1):
        half[y == kind] = np.arange((y == kind).sum()) % 2
    for side in (0, 1):
        rest = np.nonzero(half != side)[0]
        savings = (_dictionaries([words[i] for i in rest], y[rest]) if len(set(y[rest])) == 2 else _dictionaries(words, y)).savings()
        for i in np.nonzero(half == side)[0]:
            features[i] = text_features(texts[i], savings)
    center, scale = features.mean(0), features.std(0) + 1e-6
    model = _dictionaries(words, y)
    weights = _calibrated((features - center) / scale, y)
    return ToxicityModel(model.common, model.toxic, model.ordinary, tuple(center), tuple(scale), tuple(weights))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of docs (doc_id, text) with labels (doc_id, toxic 0 or 1).

    The sample is the first TOXIC_TEXTS and ORDINARY_TEXTS labelled documents in hash order, without
    those that are longer than MAX_TRAINING_CHARS.
    """
    order = F.xxhash64(F.col("doc_id"))
    chosen = labels.where("toxic = 1").orderBy(order, "doc_id").limit(TOXIC_TEXTS).union(labels.where("toxic = 0").orderBy(order, "doc_id").limit(ORDINARY_TEXTS))
    rows = docs.where(F.char_length("text") <= MAX_TRAINING_CHARS).join(chosen, "doc_id")
    sample = rows.select("doc_id", F.col("text").cast("binary").alias("text"), "toxic").toArrow().sort_by("doc_id")
    return train(sample["text"].to_pylist(), sample["toxic"].to_pylist())


_SAVINGS: dict[ToxicityModel, Savings] = {}


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, from the whole text; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if model not in _SAVINGS:
            _SAVINGS.clear()
            _SAVINGS[model] = model.savings()
        savings = _SAVINGS[model]
        features = [text_features(t.as_py() or b"", savings) for t in texts]
        return pa.array(model.score(np.array(features)) if features else [], pa.float64())

    return scored(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of docs, trained on the labels that are not held out."""
    model = train_on_labels(docs, labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return rows.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
