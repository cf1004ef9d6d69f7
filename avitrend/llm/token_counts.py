"""Token totals kept current by batches of changes.

The totals by source, language and tokenizer version are sums of signed
changes: an insert adds a document and its tokens, a delete takes them away,
and a revision does both.  Changes are summed before they are stored, and
every batch is stored once under its own name, so totals are never recounted
and a batch that is sent again changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avitrend.llm.common import text_slices
from avitrend.sources.committed import CommittedOutput

#: How byte_bpe_50k.tiktoken splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

KEYS = ["source", "lang", "tokenizer"]

_encodings: dict = {}


def _counter(folder: str | None):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        if path not in _encodings:
            with open(path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            _encodings[path] = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        encode = _encodings[path].encode_ordinary
        for batch in text_slices(batches):
            counts = [len(encode(text or "")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "source", "lang")] + [pa.array(counts, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])
    return count


def count_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, source, lang, tokens and tokenizer of every document; a null text has no tokens."""
    return (documents.select("doc_id", "source", "lang", "text")
            .mapInArrow(_counter(tokenizer_dir), "doc_id long, source string, lang string, tokens long")
            .withColumn("tokenizer", F.lit(TOKENIZER_FILE)))


def inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that replace ``old`` counts by ``new`` ones; keys may change too."""
    return deletes(old).unionByName(inserts(new))


def _batches(spark: SparkSession, rollup: str) -> CommittedOutput:
    return CommittedOutput(spark, rollup, "batches")


def commit_batch(changes: DataFrame, rollup: str, batch: str) -> bool:
    """Add a batch of changes to the totals in folder ``rollup``; False if it is there already.

    The batch counts once its files are complete and a marker names them.  A
    crash leaves at most files that no marker names, and of two callers with
    the same batch one counts.
    """
    batches = _batches(changes.sparkSession, rollup)
    if batches.committed(batch):
        return False

    def write(path: str) -> int:
        (changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.parquet(path))
        return changes.sparkSession.read.parquet(path).count()
    batches.write(batch, write)
    return True


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """documents and tokens by source, lang and tokenizer; keys that no document has left out.

    Null sources and languages are keys of their own.
    """
    paths = [marker["path"] for marker in _batches(spark, rollup).commits().values()]
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    changes = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return (changes.groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))
