"""Packing of tokenized documents into sequences of fixed length.

Bin completion: take the longest piece left, then search for the filling of
the remaining room that wastes least.  Since pieces of one length are alike,
the search works on the number of pieces of each length, and a filling is
used as often as the stock allows.  The plan therefore stays small however
many documents there are, and Spark deals the pieces onto it by their rank
among the pieces of their length.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import gapless_ranks, text_slices
from avitrend.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Fillings that the search looks at for one sequence before it takes the best so far; each number gives a plan,
#: as a longer search fills one sequence better but may leave worse stock for the others.
SEARCH_NODES = (10, 400, 2000)

#: Distinct strings without spaces, and words inside them, that a task remembers the ids of.
REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Ids of a tokenizer that lower-cases, drops white space and splits words.

    Such a tokenizer gives what stands between spaces the same ids wherever it
    stands, so each distinct string without spaces is encoded once.  Texts with characters outside ``PLAIN``,
    whose normal form may depend on their neighbours, are encoded whole.
    """

    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    PLAIN = r"[\t\n\r\x20-\x7e¡-ɏ‐-‧一-鿿]*"

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = regex.compile(self.WORDS).findall
        self.plain = re.compile(self.PLAIN).fullmatch
        self.known: dict[str, bytes] = {}
        self.word_ids: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, strings: list[str]) -> None:
        """Remember the ids of strings without spaces; each word inside them is encoded once."""
        words = [[string] if string.isalpha() else self.words(string) for string in strings]
        new = list(set().union(*words) - self.word_ids.keys())
        if new:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(new):
                raise ValueError("the tokenizer does not encode words on their own")
            data, start = ids.tobytes(), 0
            for word, end in zip(new, (4 * ends).tolist()):
                self.word_ids[word] = data[start:end]
                start = end
        ids_of = self.word_ids.__getitem__
        self.known.update((string, b"".join(map(ids_of, inner))) for string, inner in zip(strings, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.word_ids) > REMEMBERED_WORDS:
            self.word_ids.clear()
        split = [text.lower().split() if self.plain(text) else None for text in texts]
        new = list(set().union(*filter(None, split)) - self.known.keys())
        for at in range(0, len(new), 20_000):
            self.learn(new[at:at + 20_000])
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) if words is not None else
                np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                for text, words in zip(texts, split)]


_tokenizers: dict[str, WordTokenizer] = {}


def _cut(capacity: int, tokenizer_path: str | None):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        for batch in text_slices(batches):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _tokenizers[path].encode(texts)):
                ids += b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def token_pieces(documents: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, long ones cut at ``capacity``.

    Each document is its ids followed by the id 0, so an empty or null text is
    one piece of one token.  Without ``tokenizer_path`` the file
    word_bpe_49k.json in the folder named by TOKENIZER_DIR is used.
    """
    return documents.select("doc_id", "text").mapInArrow(_cut(capacity, tokenizer_path), PIECE_SCHEMA)


class _Stock:
    """The number of pieces left of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.counts[length] = count
        self.refresh()

    def refresh(self) -> None:
        """``below[n]``: the greatest length in stock of at most n, or 0.  ``shortest``: the least length in stock."""
        lengths = np.arange(len(self.counts))
        self.shortest = int(np.argmax(self.counts > 0))
        self.below = np.maximum.accumulate(np.where(self.counts > 0, lengths, 0)).tolist()

    def filling(self, room: int, nodes: int) -> list[int]:
        """Lengths in stock that fill ``room`` with little waste, longest first.

        The first branch is the best fit, which stands until a branch wastes
        less.  Where nothing fits beside the longest piece that fits, it
        dominates all shorter last pieces, so the search goes on with lengths
        that leave room for one more piece.
        """
        best: list[int] = []
        waste = room

        def visit(room: int, top: int, chosen: list[int]) -> None:
            nonlocal best, waste, nodes
            length = self.below[min(room, top)]
            while length and waste:
                if self.counts[length] > chosen.count(length):
                    rest = room - length
                    now = [*chosen, length]
                    if rest < waste:
                        best, waste = now, rest
                    nodes -= 1
                    if rest and self.below[rest]:
                        visit(rest, length, now)
                    elif rest:
                        length = min(length, room - self.shortest + 1)
                    if nodes <= 0:
                        return
                length = self.below[length - 1]

        visit(room, room, [])
        return best


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int) -> list[tuple[int, list[int]]]:
    """Fill sequences from ``counts`` pieces of each length.

    Returns (copies, lengths) for each kind of filling.  Every step lowers
    the stock of some length below what one filling takes of it, which bounds
    the number of steps by about capacity x log(capacity), not by the corpus.
    """
    stock = _Stock(counts, capacity)
    stock.counts[capacity] = 0
    stock.refresh()
    plan = [(counts[capacity], [capacity])] if counts.get(capacity) else []
    while longest := stock.below[capacity]:
        stock.counts[longest] -= 1
        lengths = [longest, *stock.filling(capacity - longest, nodes)]
        stock.counts[longest] += 1
        copies = min(int(stock.counts[length]) // lengths.count(length) for length in set(lengths))
        for length in lengths:
            stock.counts[length] -= copies
        if any(not stock.counts[length] for length in lengths):
            stock.refresh()
        plan.append((copies, lengths))
    return plan


def best_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Bin completion with short or long searches, or plain best fit, whichever needs fewest sequences."""
    least = -(-sum(length * count for length, count in counts.items()) // capacity)
    best, size = [], math.inf
    for nodes in (0, *SEARCH_NODES):
        plan = plan_sequences(counts, capacity, nodes)
        if (needed := sum(copies for copies, _ in plan)) < size:
            best, size = plan, needed
        if size == least:
            break
    return best


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as found.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Only documents longer than a sequence are cut.
    Repeated rows are packed as often as they occur; null doc_ids are kept.
    An empty table gives no rows.
    """
    pieces = materialize(token_pieces(documents, capacity, tokenizer_path), "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for copies, lengths in best_plan(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + copies, sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    spark = documents.sparkSession
    planned = spark.createDataFrame(places, "length long, first long, past long, sequence long, offset long")
    ranked = gapless_ranks(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_nth")
    nth = F.col("_nth")
    return (ranked.join(F.broadcast(planned), "length").where((nth >= F.col("first")) & (nth < F.col("past")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + nth - F.col("first")).alias("sequence_id"), "offset"))
