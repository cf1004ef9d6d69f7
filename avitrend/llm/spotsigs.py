"""SpotSigs fingerprints: content words that follow common words.

Every occurrence of a common word (an anchor) yields one signature: the
anchor and the next content words after it.  Boilerplate rarely has such
running prose, so the set of signatures describes what a text says.  Two
sets of very different size cannot be alike, so each set has a length
partition, and near sets are at most one partition apart.  A search for near
sets looks in these partitions only; the likeness of given pairs is always
worked out in full.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import shuffle_partitions, text_slices
from avitrend.session import materialize

#: Frequent function words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from has in is it of on or that the this to was were with
als auch auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu
au aux ce dans du elle en est et il la le les ne par pas pour que qui sur un une
con de del el las los no para por se su una y
""".split())

#: Content words in a signature.
CHAIN = 3

#: Texts less alike than this are not near-duplicates; it sets the width of the length partitions.
NEAR = 0.8

_words = re.compile(r"\w+").findall

PAIR_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double, length_partition int, next_length_partition int")


def signatures(text: str) -> np.ndarray:
    """The sorted distinct signatures of a text as 32-bit numbers.

    The start of a text counts as an anchor, so only a text without content
    words has none.  The last signatures may have fewer content words.
    """
    content, spots = [], [("", 0)]
    for word in _words(text.lower()):
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    keys = {f"{anchor} {' '.join(content[at:at + CHAIN])}" for anchor, at in spots if at < len(content)}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, keys), np.uint32, len(keys)))


def length_partition(size: int, near: float = NEAR) -> int:
    """Partition of a set of ``size`` signatures; near sets are at most one partition apart."""
    return int(math.log(max(size, 1)) / -math.log(near) + 1e-9)


def pruned_jaccard(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two sorted sets, or 0 where it is below ``least``.

    The sizes alone bound the likeness, which spares most comparisons of
    unlike sets.  Two empty sets are alike.
    """
    small, large = sorted((len(left), len(right)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    likeness = shared / (small + large - shared)
    return likeness if likeness >= least else 0.0


def edit_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its slice; rows arrive in order."""
    held = None
    names = [part.split()[0] for part in PAIR_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.int32()]
    for batch in text_slices(batches):
        rows = []
        for part, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "ahead", "doc_id", "text"))):
            if ahead and (held is None or held[0] != part):
                continue  # a repeated doc_id at a slice's edge: its first row was the next one
            marks = signatures(text)
            if held is not None and held[0] == part:
                _, own_id, own, print_ = held
                edited = edit_text(own, text)
                edited_print = signatures(edited)
                rows.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                             print_.astype(">u4").tobytes().hex(), edited_print.astype(">u4").tobytes().hex(),
                             pruned_jaccard(print_, edited_print), pruned_jaccard(print_, marks),
                             length_partition(len(print_)), length_partition(len(marks))))
            held = None if ahead else (part, doc_id, text, marks)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names)


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    A document is compared with its edited text (its last third replaced by
    the start of the next document) and with the next document.  Documents
    follow each other by descending doc_id, the first after the last.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next and the length partitions of the text and the next.

    A fingerprint is the sorted signatures, eight hex digits each.  A null
    text counts as empty.  Rows with equal doc_ids follow each other by text,
    those without doc_id come last.  An empty table gives no rows.

    The order is cut into slices, each with a copy of the first row of the
    next slice behind it, so texts are shuffled once and no task needs more
    than the row before.
    """
    lowest = -(1 << 63)
    docs = documents.select("doc_id", F.coalesce("doc_id", F.lit(lowest)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    count = 4 * shuffle_partitions(documents.sparkSession)
    cuts = docs.agg(F.percentile_approx("place", [i / count for i in range(1, count + 1)], 100 * count)).first()[0]
    heads = sorted(set(cuts or []))

    @F.pandas_udf("array<int>")
    def parts(places: pd.Series) -> pd.Series:
        own = [bisect_left(heads, place) for place in places]
        return pd.Series([[part, (part + 1) % len(heads)] if heads[part] == place else [part]
                          for part, place in zip(own, places)])

    return (docs.select("*", F.posexplode(parts("place")).alias("ahead", "part"))
            .repartition(count, "part").sortWithinPartitions("part", "ahead", F.desc("place"), "text")
            .select("part", F.col("ahead").cast("boolean").alias("ahead"), "doc_id", "text")
            .mapInArrow(_compare, PAIR_SCHEMA))


def _classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [signatures(text or "") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([xxhash.xxh128_hexdigest(marks.tobytes()) for marks in found], pa.string()),
             pa.array([marks.view(np.int32) for marks in found], pa.list_(pa.int32()))], ["doc_id", "class_id", "marks"])


def signature_classes(documents: DataFrame) -> DataFrame:
    """The signatures (``marks``) of each document and the class of documents that have the same.

    Every row is kept, with null or repeated doc_ids too.  Null texts and those
    without content words form one class.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_classes, "doc_id long, class_id string, marks array<int>")


def _near_likeness(near: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = [pruned_jaccard(np.array(left, np.int32), np.array(right, np.int32), near)
                        for left, right in zip(batch.column("marks").to_pylist(), batch.column("otherMarks").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("left"), batch.column("right"), pa.array(likeness, pa.float64())],
                                             ["left", "right", "likeness"])
    return compare


def near_pairs(documents: DataFrame, near: float = NEAR) -> DataFrame:
    """All pairs of signature classes with a likeness of ``near`` or more: left, right and likeness.

    :func:`signature_classes` tells which documents belong to a class, so copies
    are compared once.  An empty table gives no pairs.

    Two near sets share one of their rarest signatures, as many as a near set may
    lack and one more.  Sets meet at these in their own length partition and the
    next, which spares the common signatures nearly all comparisons.
    """
    sets = materialize(signature_classes(documents).groupBy("class_id").agg(F.first("marks").alias("marks")), "signature-sets")
    spots = sets.select("class_id", F.size("marks").alias("size"), F.explode("marks").alias("mark"))
    rare_first = F.sort_array(F.collect_list(F.struct("seen", "mark")))
    spare = (F.col("size") - F.ceil(F.col("size") * near - 1e-9) + 1).cast("int")
    posted = materialize(
        spots.join(spots.groupBy("mark").agg(F.count(F.lit(1)).alias("seen")), "mark").groupBy("class_id", "size")
        .agg(rare_first.alias("spots"))
        .select("class_id", "size", F.floor(F.log("size") / -math.log(near) + 1e-9).alias("part"),
                F.explode(F.slice("spots.mark", F.lit(1), spare)).alias("mark")), "rare-signatures")
    smaller = posted.select(F.col("class_id").alias("left"), F.col("size").alias("leftSize"), "mark",
                            F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    in_order = (F.col("leftSize") < F.col("size")) | ((F.col("leftSize") == F.col("size")) & (F.col("left") < F.col("class_id")))
    pairs = (smaller.join(posted, ["part", "mark"]).where(in_order & (F.col("leftSize") >= F.col("size") * near - 1e-9))
             .select("left", F.col("class_id").alias("right")).distinct())
    return (pairs.join(sets.withColumnRenamed("class_id", "left"), "left")
            .join(sets.withColumnsRenamed({"class_id": "right", "marks": "otherMarks"}), "right")
            .select("left", "right", "marks", "otherMarks")
            .mapInArrow(_near_likeness(near), "left string, right string, likeness double").where("likeness > 0"))
