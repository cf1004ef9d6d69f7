"""Scoring text with a hashed maximum-entropy language model.

The chance of a word is that of its class after the words before it, times
that of the word within its class.  Frequent words are classes of their own;
others share a class by how they end.  The class is a softmax over hashed
features: the word before, the classes of the two words before, and, skipping
these, the classes of the two before them and the second word before.

Training follows the gradient of the likelihood.  Its first step, from equal
weights, depends only on how often each feature meets each class, which all
texts are counted for.  Later steps, made by many tasks at once and averaged,
set how far each kind of feature is trusted.  Word counts may not fit a task's
memory: only the most frequent words are sent to all tasks, and the others are
joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import text_slices
from avitrend.llm.terms import byte_table, split_terms
from avitrend.session import materialize

#: Words are all that stands between ASCII white space.
WORD_BYTES = byte_table(lambda b: b != 32 and not 9 <= b <= 13)

CLASSES = 64
#: Classes of a single frequent word; the first is the end of a text.
SINGLE_WORDS = 32
#: Hashed features for words; those for two classes have CLASSES x CLASSES places.
WORD_FEATURES = 1 << 13
KINDS = ((WORD_FEATURES, "word before"), (CLASSES ** 2, "two classes before"),
         (CLASSES ** 2, "third and fourth class before"), (WORD_FEATURES, "second word before"))
FEATURES = sum(size for size, _ in KINDS)
#: Occurrences that a feature needs for half of its own weight.
SMOOTHING = 60.0
#: The later steps: each takes another one of so many parts of the training texts, and together they take all.
STEPS = 3
RATE = 0.05
BATCH_WORDS = 4096
#: Words scored at one time, few enough for the weights to stay in a processor's cache.
SCORED_WORDS = 1024
#: All tasks hold the counts of words that are at least one in so many tokens, so of no more words than that.
FREQUENT_WORDS = 2_000_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` (word, count) is a stored table; the empty word stands for the end of a text."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: pa.Array
    frequent_counts: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    class_totals: np.ndarray


def word_classes(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """The class of each word; ``frequent`` holds the most frequent words in order."""
    alone = pc.fill_null(pc.index_in(words, value_set=frequent[:SINGLE_WORDS]), -1).to_numpy(zero_copy_only=False)
    stem = pc.ascii_rtrim(words.cast(pa.large_string(), safe=False), characters=".,;:!?").cast(pa.large_binary())
    ending = np.array(pc.binary_slice(stem, -2).to_pylist() or [b""], "S2").view("<u2")[:len(words)].astype(np.uint64)
    shared = SINGLE_WORDS + (ending * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(CLASSES - SINGLE_WORDS)
    return np.where(alone >= 0, alone, shared.astype(np.int64))


def _word_features(words: pa.Array) -> np.ndarray:
    letters = np.array(words.to_pylist() or [b""], "S16").view("<u8").reshape(-1, 2)[:len(words)]
    mixed = (letters[:, 0] * np.uint64(0x9E3779B97F4A7C15)) ^ (letters[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F))
    return (mixed * np.uint64(0x165667B19E3779F9) >> np.uint64(65 - WORD_FEATURES.bit_length())).astype(np.int64)


class _Tokens:
    """The tokens of some texts, each text closed by an end token, with classes and features."""

    def __init__(self, texts: pa.Array, frequent: pa.Array):
        owner, terms = split_terms(texts, WORD_BYTES)
        coded = terms.dictionary_encode()
        self.words = pa.concat_arrays([pa.array([b""], pa.large_binary()), coded.dictionary.cast(pa.large_binary())])
        self.sizes = np.bincount(owner, minlength=len(texts)) + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.code = np.zeros(len(owner) + len(texts), np.int64)
        self.code[np.arange(len(owner)) + owner] = coded.indices.to_numpy() + 1
        self.place = np.arange(len(self.code)) - np.repeat(self.starts, self.sizes)
        self.classes = word_classes(self.words, frequent)[self.code]
        self.hashed = _word_features(self.words)[self.code]

    def _back(self, values: np.ndarray, steps: int) -> np.ndarray:
        """What stood ``steps`` tokens before; the end token where the text had not begun."""
        before = np.zeros_like(values)
        before[steps:] = values[:-steps]
        before[self.place < steps] = 0
        return before

    def features(self) -> np.ndarray:
        """One feature of each kind for every token, as kinds x tokens."""
        one, two, three, four = (self._back(self.classes, steps) for steps in (1, 2, 3, 4))
        first = np.cumsum([0, *(size for size, _ in KINDS)])
        return np.stack([self._back(self.hashed, 1), first[1] + one * CLASSES + two,
                         first[2] + three * CLASSES + four, first[3] + self._back(self.hashed, 2)])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[pa.Table] = []
    ends = 0

    def counted() -> list[pa.RecordBatch]:
        total = pa.concat_tables(found).group_by("word").aggregate([("count", "sum")])
        found.clear()
        return total.select(["word", "count_sum"]).rename_columns(["word", "count"]).to_batches()

    for batch in text_slices(batches):
        words, counts = pc.value_counts(split_terms(batch.column("text"), WORD_BYTES)[1]).flatten()
        found.append(pa.table({"word": words.cast(pa.binary()), "count": counts}))
        ends += batch.num_rows
        if sum(map(len, found)) > COUNTED_WORDS:
            yield from counted()
    if ends:
        found.append(pa.table({"word": pa.array([b""]), "count": pa.array([ends])}))
        yield from counted()


def _count_features(frequent: pa.Array):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(FEATURES * CLASSES, np.int64)
        for batch in text_slices(batches):
            tokens = _Tokens(batch.column("text"), frequent)
            for feature in tokens.features():
                met += np.bincount(feature * CLASSES + tokens.classes, minlength=len(met))
        met = met.reshape(FEATURES, CLASSES)
        used = np.flatnonzero(met.any(axis=1))
        for at in range(0, len(used), 5_000):
            yield _feature_rows(used[at:at + 5_000], met)
    return count


def _feature_rows(used: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
    counts = pa.FixedSizeListArray.from_arrays(pa.array(met[used].ravel()), CLASSES).cast(pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), counts], ["feature", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    met = np.zeros((FEATURES, CLASSES), np.int64)
    for batch in batches:
        np.add.at(met, batch.column("feature").to_numpy(), batch.column("counts").flatten().to_numpy().reshape(-1, CLASSES))
    used = np.flatnonzero(met.any(axis=1))
    if len(used):
        yield _feature_rows(used, met)


def _chances(model: LanguageModel, features: np.ndarray, gathered: list[np.ndarray] | None = None) -> np.ndarray:
    """The chance of every class for each token; ``gathered`` receives the weights of each kind."""
    logits = np.repeat(model.bias[None], features.shape[1], axis=0)
    for trust, feature in zip(model.trust, features):
        weights = model.weights.take(feature, axis=0)
        if gathered is not None:
            gathered.append(weights)
        logits += weights * trust
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _follow_gradient(model: LanguageModel):
    """Each task moves the trust on its own texts and returns where it got."""
    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = replace(model, trust=model.trust.copy()), 0
        for batch in text_slices(batches):
            tokens = _Tokens(batch.column("text"), model.frequent)
            features = tokens.features()
            for at in range(0, len(tokens.code), BATCH_WORDS):
                gathered: list[np.ndarray] = []
                actual = tokens.classes[at:at + BATCH_WORDS]
                error = -_chances(own, features[:, at:at + BATCH_WORDS], gathered)
                error[np.arange(len(actual)), actual] += 1
                own.trust[:] += RATE * len(actual) / BATCH_WORDS * np.array([np.einsum("ij,ij->", error, w) for w in gathered]) / len(actual)
                seen += len(actual)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([own.trust.astype(float).tolist()]), pa.array([seen])], ["trust", "seen"])
    return follow


def _class_totals(frequent: pa.Array):
    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            of = word_classes(batch.column("word").cast(pa.large_binary()), frequent)
            np.add.at(sums, of, batch.column("count").to_numpy())
            words += np.bincount(of, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sums), pa.array(words)], ["class", "sum", "words"])
    return total


def train(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (text); a null text counts as empty.

    Without any text every class is equally likely and no word is known.
    """
    texts = texts.select("text")
    counts = materialize(texts.mapInArrow(_count_words, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")),
                         "word-counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("word").alias("words")).first()
    top = (counts.where((F.length("word") > 0) & (F.col("count") * FREQUENT_WORDS >= totals.tokens)).toArrow()
           .sort_by([("count", "descending"), ("word", "ascending")]))
    ends = counts.where(F.length("word") == 0).first()
    frequent = pa.concat_arrays([pa.array([b""], pa.large_binary()), *(c.cast(pa.large_binary()) for c in top.column("word").chunks)])
    frequent_counts = np.append(ends["count"] if ends else 0, top.column("count").to_numpy()).astype(np.int64)

    sums, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in counts.mapInArrow(_class_totals(frequent[:SINGLE_WORDS]), "class long, sum long, words long").groupBy("class").agg(
            F.sum("sum").alias("sum"), F.sum("words").alias("words")).collect():
        sums[row["class"]], words[row["class"]] = row["sum"], row["words"]
    prior = (sums + 1) / (sums.sum() + CLASSES)

    met = np.zeros((FEATURES, CLASSES), np.float32)
    rows = (texts.mapInArrow(_count_features(frequent[:SINGLE_WORDS]), "feature int, counts array<long>")
            .groupBy((F.col("feature") % 32).alias("part")).applyInArrow(_add_up, "feature int, counts array<long>").toArrow())
    if rows.num_rows:
        met[rows.column("feature").to_numpy()] = np.concatenate(
            [c.flatten().to_numpy() for c in rows.column("counts").chunks]).reshape(-1, CLASSES)
    uses = met.sum(axis=1, keepdims=True)
    weights = np.log((met + SMOOTHING * prior) / ((uses + SMOOTHING) * prior)).astype(np.float32)
    model = LanguageModel(counts, totals.tokens, totals.words, frequent, frequent_counts, np.log(prior).astype(np.float32),
                          weights, np.full(len(KINDS), 0.4, np.float32), sums + words + 1)
    part = F.pmod(F.xxhash64("text"), F.lit(STEPS))
    for step in range(STEPS):
        moved = texts.where(part == step).mapInArrow(_follow_gradient(_for_tasks(model, SINGLE_WORDS)), "trust array<double>, seen long")
        total = moved.select(F.posexplode("trust").alias("kind", "trust"), "seen").groupBy("kind").agg(
            (F.sum(F.col("trust") * F.col("seen")) / F.sum("seen")).alias("trust")).collect()
        if total:
            model = replace(model, trust=np.array([row.trust for row in sorted(total)], np.float32))
    return model


def _for_tasks(model: LanguageModel, words: int) -> LanguageModel:
    """The model without its table and with the first ``words`` frequent words only."""
    return replace(model, counts=None, frequent=model.frequent[:words], frequent_counts=model.frequent_counts[:words])


PART_SCHEMA = "doc_id long, n_tokens long, known long, word_part double, class_part double, rare array<binary>"


def _score_texts(model: LanguageModel):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = np.log10(model.class_totals)
        for batch in text_slices(batches):
            tokens = _Tokens(batch.column("text"), model.frequent)
            features, chance = tokens.features(), np.empty(len(tokens.code))
            for at in range(0, len(tokens.code), SCORED_WORDS):
                found = _chances(model, features[:, at:at + SCORED_WORDS])
                chance[at:at + SCORED_WORDS] = found[np.arange(len(found)), tokens.classes[at:at + SCORED_WORDS]]
            place = pc.fill_null(pc.index_in(tokens.words, value_set=model.frequent), -1).to_numpy(zero_copy_only=False)
            count = np.where(place >= 0, model.frequent_counts[place], 0)[tokens.code]
            rare = (place < 0)[tokens.code]
            ends = np.add.reduceat(rare.astype(np.int64), tokens.starts)
            words = tokens.words.take(pa.array(tokens.code[rare])).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens.sizes), pa.array(np.add.reduceat((count > 0).astype(np.int64), tokens.starts)),
                 pa.array(np.add.reduceat(np.log10(count + 1.0), tokens.starts)),
                 pa.array(np.add.reduceat(np.log10(np.maximum(chance, 1e-30)) - within[tokens.classes], tokens.starts)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ends)), pa.int32()), words)],
                [column.split()[0] for column in PART_SCHEMA.split(", ")])
    return score


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of all documents (doc_id, text).

    Returns doc_id; n_tokens, the words and the end; n_known, those met in
    training; base_score, from word counts alone; and score, by the model.  A
    null text counts as empty.  Rows with repeated or null doc_ids are scored
    one by one.
    """
    parts = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .mapInArrow(_score_texts(_for_tasks(model, len(model.frequent))), PART_SCHEMA)
                        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = parts.select("row", F.explode("rare").alias("word")).join(model.counts, "word").groupBy("row").agg(
        F.count("count").alias("_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("_word_part"))
    words = F.col("word_part") + F.coalesce("_word_part", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (words - F.col("n_tokens") * F.log10(F.lit(float(model.train_tokens + model.distinct_tokens + 1)))).alias("base_score"),
        (words + F.col("class_part")).alias("score"))
