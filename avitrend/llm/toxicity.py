"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text.  The other is the same
with the word stems appended that tell toxic text apart.  A window of a few words that compresses
better with the second is closer to toxic text.  How much better the windows
of a text do is turned into a probability by a logistic fit on texts that
trained neither dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import text_slices
from avitrend.session import materialize

WINDOW_WORDS = 8
LEVEL = 3
DICTIONARY_BYTES = 16_384

#: Labelled texts used for training at most, half of them for the dictionaries; taken by a hash of doc_id.
TRAINING_TEXTS = 20_000
#: Windows of ordinary text that the ordinary dictionary is trained on at most.
TRAINING_WINDOWS = 60_000
#: Word stems in the toxic dictionary at most, and the least log-likelihood ratio of a stem.
TELLING_STEMS = 400
LEAST_RATIO = 30.0
STEM_LETTERS = (5, 6, 7, 8)

_words = re.compile(r"\w+").findall


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the logistic weights of the window measures."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()


def windows(text: str) -> list[bytes]:
    words = text.lower().split()
    return [f" {' '.join(words[i:i + WINDOW_WORDS])}".encode() for i in range(0, len(words), WINDOW_WORDS)]


def _compressor(content: bytes):
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                    write_dict_id=False, write_checksum=False).compress


MEASURES = 5


def _measures(model: ToxicityModel):
    """What the windows of a text save with the toxic dictionary, in a few numbers."""
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic)

    def measure(text: str) -> tuple[float, ...]:
        saved = np.array([len(ordinary(window)) - len(toxic(window)) for window in windows(text)] or [0], float)
        top = np.sort(saved)[-3:]
        return (1.0, min(top[-1], 12) / 4, min(top.sum(), 30) / 10, float(saved.mean()), float(np.log(len(saved))) / 4)
    return measure


def _stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        stems, toxic = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(_words(text.lower()))
            found = {word[:n] for n in STEM_LETTERS for word in words if len(word) >= n} | {w for w in words if len(w) > 3}
            stems.extend(found)
            toxic.extend([label] * len(found))
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(toxic, pa.int32())], ["stem", "toxic"])


def _telling_stems(texts: DataFrame) -> list[str]:
    """Stems that a larger share of toxic than of ordinary texts hold, most telling last."""
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, ordinary = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not ordinary:
        return []

    def fit(hits, size, share):
        return hits * F.log(F.greatest(share, F.lit(1e-9))) + (size - hits) * F.log(F.greatest(1 - share, F.lit(1e-9)))

    a, b = F.col("a"), F.col("b")
    both = (a + b) / (toxic + ordinary)
    ratio = 2 * (fit(a, toxic, a / toxic) + fit(b, ordinary, b / ordinary) - fit(a, toxic, both) - fit(b, ordinary, both))
    counts = texts.select("text", "toxic").mapInArrow(_stems, "stem string, toxic int").groupBy("stem").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    telling = (counts.where((a / toxic > 3 * (b + 0.5) / ordinary) & (a > 1)).withColumn("ratio", ratio)
               .where(F.col("ratio") > LEAST_RATIO).orderBy(F.desc("ratio"), "stem").limit(TELLING_STEMS).collect())
    return [row.stem for row in reversed(telling)]


def _logistic(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights by Newton steps with a little shrinkage."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + 0.1 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return tuple(weights.tolist())


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents (doc_id, text) that have labels (doc_id, toxic 0 or 1).

    At most ``TRAINING_TEXTS`` labels are used, whatever the tables' sizes, and
    only their texts are read.  Without both labels every text gets the share
    of toxic labels, or 0.
    """
    half = F.xxhash64("text", F.lit("half")) % 2 == 0
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    texts = materialize(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
                        .select("text", "toxic"), "toxicity-training")
    stems = _telling_stems(texts.where(half))
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda word: word != "")
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words"), F.lit(1)), F.lit(WINDOW_WORDS)),
                         lambda at: F.concat(F.lit(" "), F.array_join(F.slice("_words", at, WINDOW_WORDS), " ")))
    sample = [row.window.encode() for row in
              texts.where(half & (F.col("toxic") == 0)).select(words.alias("_words")).select(F.explode(pieces).alias("window"))
              .distinct().orderBy(F.xxhash64("window")).limit(TRAINING_WINDOWS).collect()]
    try:
        ordinary = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
        ordinary = b"".join(sample)[:DICTIONARY_BYTES] or b" " * 8
    model = ToxicityModel(ordinary, ordinary + f" {' '.join(stems)} ".encode())
    rows = np.array([row.measures + [row.toxic] for row in
                     texts.where(~half).mapInArrow(_measure_batches(model), "toxic int, measures array<double>").collect()],
                    float).reshape(-1, MEASURES + 1)
    if not len(rows) or len(set(rows[:, -1])) < 2:
        share = rows[:, -1].mean() if len(rows) else 0.0
        return ToxicityModel(model.ordinary, model.toxic, (30.0 * (2 * share - 1), *[0.0] * (MEASURES - 1)))
    return ToxicityModel(model.ordinary, model.toxic, _logistic(rows[:, :-1], rows[:, -1]))


def _measure_batches(model: ToxicityModel):
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = _measures(model)
        for batch in text_slices(batches):
            found = [of_text(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.float64()))], ["toxic", "measures"])
    return measure


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every document: the chance that its text is toxic.

    Only the text is looked at; a null text counts as empty.  All rows are
    kept, also those with null or repeated doc_ids.
    """
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text, weights = _measures(model), np.array(model.weights)
        for batch in text_slices(batches):
            rows = np.array([of_text(text or "") for text in batch.column("text").to_pylist()]).reshape(-1, MEASURES)
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score_batches, "doc_id long, score double")
