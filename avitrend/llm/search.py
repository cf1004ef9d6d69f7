"""Ranked lexical search with a length-stratified index.

How much a term's count adds to a score depends on the length of the document
only through a coarse normaliser.  The index keeps documents in order of their
length, so those with an equal normaliser, a stratum, lie next to each other.
What a count adds is then worked out once for each stratum and count, and the
greatest count of each term bounds what any document of the stratum can
score.  A search visits strata from the highest bound on and stops when no
document left can reach the best ones found.

The index is cut into slices of a fixed number of terms, which tasks search on
their own; only their best documents are compared across slices.  It holds
lengths, not normalisers, so it can grow by the index of further documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avitrend.llm.common import text_slices
from avitrend.llm.terms import byte_table, split_terms

#: ASCII letters and digits, and all other characters, make terms.
TERM_BYTES = byte_table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127)

#: Term occurrences in one slice of the index, apart from the last text's.
SLICE_TERMS = 4_000_000
#: Strata that a search visits together at first; then twice as many each time.
STRATA_AT_ONCE = 16
#: Queries that are searched for in one pass over the index.
QUERIES_AT_ONCE = 256

# The row of the empty term lists all documents of the slice, their lengths standing for counts.
INDEX_SCHEMA = ("slice long, term binary, documents long, occurrences long, "
                "places array<int>, counts array<int>, doc_ids array<long>")


def _slice_rows(number: int, owners: list[np.ndarray], terms: list[pa.Array], doc_ids: pa.Array) -> Iterator[pa.RecordBatch]:
    """Index rows of one slice; documents are numbered by length."""
    owner = np.concatenate(owners)
    words = pa.chunked_array(terms, pa.large_binary()).combine_chunks().dictionary_encode()
    lengths = np.bincount(owner, minlength=len(doc_ids))
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return
    place = np.empty(len(doc_ids), np.int64)
    place[order] = np.arange(len(order))
    keys, counts = np.unique(words.indices.to_numpy().astype(np.int64) * len(order) + place[owner], return_counts=True)
    code, places = np.divmod(keys, len(order))
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    offsets = np.append(starts, len(code))

    def rows(names, bounds, places, counts, ids) -> pa.RecordBatch:
        held = [pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), pa.array(values, pa.int32()))
                for values in (places, counts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), number)), names.cast(pa.binary()), pa.array(np.diff(bounds)),
             pa.array(np.add.reduceat(counts.astype(np.int64), bounds[:-1] - bounds[0])), *held, ids],
            ["slice", "term", "documents", "occurrences", "places", "counts", "doc_ids"])

    ids = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), doc_ids.take(pa.array(order)))
    yield rows(pa.array([b""]), np.array([0, len(order)]), np.arange(len(order)), lengths[order], ids)
    names = words.dictionary.take(pa.array(code[starts]))
    for at in range(0, len(names), 50_000):
        bounds = offsets[at:at + 50_001]
        part = slice(bounds[0], bounds[-1])
        yield rows(names[at:at + 50_000], bounds, places[part], counts[part],
                   pa.nulls(len(bounds) - 1, pa.list_(pa.int64())))


def _index_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    owners, terms, ids, held, documents = [], [], [], 0, 0
    for batch in text_slices(batches):
        owner, found = split_terms(batch.column("text"), TERM_BYTES)
        owners.append(owner.astype(np.int64) + documents)
        terms.append(found)
        ids.append(batch.column("doc_id"))
        held, documents = held + len(found), documents + batch.num_rows
        if held >= SLICE_TERMS:
            yield from _slice_rows(number, owners, terms, pa.concat_arrays(ids))
            number += 1
            owners, terms, ids, held, documents = [], [], [], 0, 0
    if documents:
        yield from _slice_rows(number, owners, terms, pa.concat_arrays(ids))


def build_index(documents: DataFrame) -> DataFrame:
    """The index of all documents (doc_id, text), to be stored as a table before it is searched.

    Each row of the table is a document of its own, also where doc_ids repeat
    or are null.  Documents without terms, such as null and empty texts, can
    never be found and are left out; an empty table gives an empty index.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index_slices, INDEX_SCHEMA)


class _Queries:
    """The terms of some queries with their weights, as one matrix."""

    def __init__(self, texts: list[str | None]):
        owner, terms = split_terms(pa.array(texts, pa.string()), TERM_BYTES)
        self.codes: dict[bytes, int] = {}
        self.terms_of: list[np.ndarray] = []
        words = terms.to_pylist()
        found: list[set[int]] = [set() for _ in texts]
        for i, word in zip(owner.tolist(), words):
            found[i].add(self.codes.setdefault(word, len(self.codes)))
        self.terms_of = [np.array(sorted(codes), np.int64) for codes in found]
        self.weights = np.zeros(len(self.codes), np.int64)


def _impact(counts: np.ndarray, normaliser: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * normaliser)


def _best_in_slice(queries: _Queries, n_documents: int, n_terms: int, top: int):
    """A function that finds the best documents of one slice for each query."""
    def search(rows: pa.Table) -> pa.Table:
        code = rows.column("code").to_numpy()
        everything = int(np.flatnonzero(code < 0)[0])
        lengths = rows.column("counts")[everything].values.to_numpy().astype(np.int64)
        ids = rows.column("doc_ids")[everything].values
        normaliser = 10 + 90 * lengths * n_documents // n_terms
        first = np.flatnonzero(np.diff(normaliser, prepend=-1))  # first place of each stratum
        strata = len(first)
        stratum = np.repeat(np.arange(strata), np.diff(first, append=len(lengths)))

        rows = rows.filter(pc.greater_equal(rows.column("code"), 0))
        sizes = pc.list_value_length(rows.column("places")).to_numpy()
        places = pc.list_flatten(rows.column("places")).to_numpy()
        counts = pc.list_flatten(rows.column("counts")).to_numpy().astype(np.int64)
        cell = np.repeat(rows.column("code").to_numpy().astype(np.int64), sizes) * strata + stratum[places]
        order = np.lexsort((counts, cell))
        places, counts, cell = places[order], counts[order], cell[order]
        new = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(counts, prepend=-1) != 0))
        once = _impact(counts[new], normaliser[first][cell[new] % strata])
        impact = np.repeat(once, np.diff(new, append=len(cell)))
        gain = impact * queries.weights[cell // strata]
        starts = np.searchsorted(cell, np.arange(len(queries.weights) * strata + 1))
        greatest = np.zeros(len(queries.weights) * strata, np.int64)
        filled = starts[1:] > starts[:-1]
        greatest[filled] = gain[starts[1:][filled] - 1]
        greatest = greatest.reshape(-1, strata)

        ties = pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, terms in enumerate(queries.terms_of):
            bounds = greatest[terms].sum(axis=0)
            best_score, best_place = np.zeros(0, np.int64), np.zeros(0, np.int64)
            order, at, step = np.argsort(-bounds, kind="stable"), 0, STRATA_AT_ONCE
            while True:
                least = best_score[-1] if len(best_score) == top else 1
                visited = order[at:at + step]
                visited = visited[bounds[visited] >= least]
                if not len(visited):
                    break
                cells = (terms[:, None] * strata + visited).ravel()
                sizes = starts[cells + 1] - starts[cells]
                postings = np.arange(sizes.sum()) + np.repeat(starts[cells] - np.cumsum(sizes) + sizes, sizes)
                score = np.zeros(len(lengths), np.int64)
                np.add.at(score, places[postings], gain[postings])
                good = np.flatnonzero(score >= least)
                best_score = np.concatenate([best_score, score[good]])
                best_place = np.concatenate([best_place, good])
                keep = np.lexsort((ties[best_place], -best_score))[:top]
                best_score, best_place = best_score[keep], best_place[keep]
                at, step = at + step, 2 * step
            found.append((np.full(len(best_score), query), best_place, best_score))
        query, place, score = (np.concatenate(column).astype(np.int64) for column in zip(*found))
        return pa.table({"query": pa.array(query), "doc_id": ids.take(pa.array(place)), "score": pa.array(score)})
    return search


def _search(index: DataFrame, asked: list, top: int) -> DataFrame:
    spark = index.sparkSession
    queries = _Queries([row.text for row in asked])
    codes = spark.createDataFrame([(bytearray(), -1), *((bytearray(word), code) for word, code in queries.codes.items())],
                                  "term binary, code int")
    rows = index.join(F.broadcast(codes), "term")
    totals = {row.code: row for row in rows.groupBy("code").agg(F.sum("documents").alias("documents"),
                                                                F.sum("occurrences").alias("occurrences")).collect()}
    n_documents, n_terms = (totals[-1].documents, totals[-1].occurrences) if totals else (0, 0)
    for code in range(len(queries.weights)):
        holding = totals[code].documents if code in totals else 0
        queries.weights[code] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))
    best = (rows.select("slice", "code", "places", "counts", "doc_ids").groupBy("slice")
            .applyInArrow(_best_in_slice(queries, n_documents, n_terms, top), "query long, doc_id long, score long"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], "query long, item_id long")
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(index: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of a stored index for each query (item_id, text), best first.

    Returns item_id, rank from 1, doc_id and score.  Documents with equal
    scores come by doc_id, null last; those without any weight are not
    returned.  Every row of ``queries`` is a query of its own; one without
    terms finds nothing.  Queries are taken in blocks of about
    ``QUERIES_AT_ONCE``, each of which reads its own terms from the index.
    """
    blocks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (
        _search(index, queries.where(block == i).select(F.col("item_id").cast("long").alias("item_id"), "text").collect(), top)
        for i in range(blocks)))
