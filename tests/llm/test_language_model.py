"""The language model on held-out texts, and its word counts against plain ones."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest

from avitrend.llm import language_model
from tests.llm import brute
from tests.llm.conftest import prose


@pytest.mark.parametrize("frequent", [2_000_000, 40])
def test_word_counts(documents, texts, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "COUNTED_WORDS", 100)
    rows = language_model.score(documents, language_model.train(documents.where("doc_id % 3 > 0"))).collect()
    tokens = {i: [*brute.WORD.findall(brute.lower(text)), ""] for i, text in enumerate(texts)}
    counts = Counter(word for i, words in tokens.items() if i % 3 for word in words)
    assert sorted(r.doc_id for r in rows) == sorted(tokens)
    for row in rows:
        words = tokens[row.doc_id]
        plain = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert row.base_score == pytest.approx(plain)


def test_held_out_text_in_two_languages(spark):
    """What came before tells which of two made-up languages goes on."""
    def text(i):
        return prose(i, 90) if i % 2 else " ".join(f"{word[::-1]}qu" for word in prose(i, 90).split())
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    rows = language_model.score(docs, language_model.train(docs.where("doc_id < 450"))).where("doc_id >= 450").collect()
    tokens = sum(r.n_tokens for r in rows)
    assert sum(r.score for r in rows) / tokens > sum(r.base_score for r in rows) / tokens + 0.1


def test_chances_of_all_words_add_up_to_one(spark):
    """After any text, known words and one unknown word of each class share a chance of one."""
    docs = spark.createDataFrame([(i, prose(i, 60)) for i in range(40)], "doc_id long, text string")
    model = language_model.train(docs)
    known = [bytes(r.word).decode() for r in model.counts.collect() if len(r.word)]
    start = prose(3, 5)

    single = model.frequent[:language_model.SINGLE_WORDS]
    unknown, seen = [], set()
    for i in range(20_000):
        word = f"zz{i}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}"
        kind = int(language_model.word_classes(pa.array([word.encode()], pa.large_binary()), single)[0])
        if kind not in seen:
            seen.add(kind)
            unknown.append(word)
        if len(seen) == language_model.CLASSES - language_model.SINGLE_WORDS:
            break
    tokens = language_model._Tokens(pa.array([f"{start} {word}" for word in [*known, *unknown]]), single)
    chances = language_model._chances(model, tokens.features())
    at = tokens.starts + tokens.sizes - 2
    counts = {bytes(r.word).decode(): r["count"] for r in model.counts.collect()}
    total = sum(chances[i, tokens.classes[i]] * (counts.get(word, 0) + 1) / model.class_totals[tokens.classes[i]]
                for i, word in zip(at, [*known, *unknown]))
    end = chances[at[0], 0] * (counts[""] + 1) / model.class_totals[0]
    assert len(unknown) == 32 and 0.95 < total + end < 1.00001


def test_every_text_counts_towards_the_trust(spark):
    """Whatever the only text is, it moves the trust from where it began."""
    for i in range(4):
        docs = spark.createDataFrame([(i, prose(i, 90))], "doc_id long, text string")
        trust = language_model.train(docs).trust.tolist()
        assert max(abs(kind - 0.4) for kind in trust) > 1e-6


def test_odd_rows_and_empty_tables(spark, odd_rows, empty):
    model = language_model.train(odd_rows)
    assert language_model.score(odd_rows, model).count() == odd_rows.count()
    assert language_model.score(empty, model).count() == 0
    rows = language_model.score(odd_rows, language_model.train(empty)).collect()
    assert len(rows) == odd_rows.count() and all(r.n_known == 0 and r.base_score == 0 for r in rows)
