"""The text operators against plain restatements, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from avitrend.llm import mixing, packing, quality, repeats, shards, simhash, spotsigs, suffixes, token_counts, toxicity, warc
from tests.llm import brute
from tests.llm.conftest import LABELS, prose


def test_edited_fingerprints(documents, texts):
    rows = {r.doc_id: r for r in spotsigs.edited_fingerprints(documents).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, row in rows.items():
        text, following = texts[i] or "", texts[i - 1] or ""
        edited = spotsigs.edit_text(text, following)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other, then = (set(spotsigs.signatures(t).tolist()) for t in (text, edited, following))
        assert row.near_edited == (len(own & other) / len(own | other) if own | other else 1.0)
        assert row.near_next == (len(own & then) / len(own | then) if own | then else 1.0)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[3].fingerprint


def test_pruned_jaccard_and_length_partitions():
    sets = [np.arange(n) for n in (0, 1, 3, 8, 9, 10, 11, 100)]
    for left in sets:
        for right in sets:
            full = spotsigs.pruned_jaccard(left, right)
            assert spotsigs.pruned_jaccard(left, right, 0.8) == (full if full >= 0.8 else 0.0)
            if full >= 0.8:
                assert abs(spotsigs.length_partition(len(left)) - spotsigs.length_partition(len(right))) <= 1


def test_near_duplicate_groups(documents, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    marks = {i: brute.simhash(text) for i, text in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == marks
    assert {i: r.component_id for i, r in rows.items()} == brute.groups(marks)


def test_one_document_of_each_group_stays(spark, documents, texts):
    groups = brute.groups({i: brute.simhash(text) for i, text in enumerate(texts)})
    assert sorted(r.doc_id for r in simhash.keep_one(documents).collect()) == sorted(set(groups.values()))
    # One doc_id with two texts: only the text that repeats an earlier document goes.
    rows = [(1, prose(1, 80)), (5, prose(1, 80)), (5, prose(2, 80)), (7, prose(2, 80)), (None, prose(1, 80))]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, prose(1, 80)), (1, prose(1, 80)), (5, prose(2, 80))])


def test_simhash_links_connect_all_near_marks(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    marks = {int(c) for c in centres} | {int(c) ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 5), replace=False))
                                         for c in centres for _ in range(12)}
    marks = sorted(marks)
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    tree = simhash.connected(simhash.near_links(spark.createDataFrame(signed, "mark long")))
    root = {r.node % (1 << 64): r.root % (1 << 64) for r in tree.collect()}
    expected = brute.groups(dict(enumerate(marks)))
    ours, plain = defaultdict(set), defaultdict(set)
    for i, mark in enumerate(marks):
        ours[root.get(mark, mark)].add(i)
        plain[expected[i]].add(i)
    assert {frozenset(g) for g in ours.values()} == {frozenset(g) for g in plain.values()}


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "left long, right long")
    assert {tuple(r) for r in simhash.connected(links).select("node", "root").collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeat_summary(documents, texts, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot)
    monkeypatch.setattr(repeats, "HOT_SHARE", 100_000 if hot > 1 else 10_000_000)
    rows = {r.doc_id: tuple(r)[1:] for r in repeats.repeat_summary(documents).collect()}
    assert rows == brute.repeats(dict(enumerate(texts)))


def test_a_row_held_twice_keeps_its_text(spark):
    # A union keeps both copies apart, and the small table of runs is broadcast to them.
    text, other = prose(40, 60), prose(41, 60)
    rows = spark.createDataFrame([(1, text, len(text)), (None, other, len(other))], "doc_id long, text string, n_chars long").coalesce(1)
    later = spark.createDataFrame([(2, f"{text} end", len(text) + 4)], rows.schema)
    docs = rows.union(rows).union(later).union(later)
    kept = sorted((r.doc_id or 0, r.text, r.n_chars) for r in repeats.remove_repeats(docs).collect())
    assert kept == [(0, other, len(other))] * 2 + [(1, text, len(text))] * 2 + [(2, " end", 4)] * 2
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.repeat_summary(docs).collect()) == [
        (0, 0), (0, 0), (1, 0), (1, 0), (2, len(text)), (2, len(text))]


def test_remove_repeats_keeps_characters_whole(spark):
    shared = "größer öäü " * 12
    docs = spark.createDataFrame([(1, shared, 1), (2, f"é{shared}ß Rest", 2), (3, None, None)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert kept[2].text.startswith("é") and kept[2].text.endswith("Rest") and len(kept[2].text) < 20
    assert kept[2].n_chars == len(kept[2].text) and kept[3].text is None


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(2)
    for _ in range(60):
        text = np.append(draw.integers(1, draw.integers(2, 6), draw.integers(1, 60)), 0)
        plain = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        order = suffixes.suffix_array(text, 100)
        assert order.tolist() == plain
        shared = suffixes.permuted_common_prefixes(text, order, 100)
        for before, at in zip(plain, plain[1:]):
            assert shared[at] == len(os.path.commonprefix([text[before:].tolist(), text[at:].tolist()]))


def test_text_statistics(documents, texts):
    rows = {r.doc_id: tuple(r.stats)[:5] for r in quality.text_statistics(documents).collect()}
    assert rows == {i: brute.statistics(text) for i, text in enumerate(texts)}


def test_learned_rules_reject_bad_and_keep_good(spark):
    good = [(i, prose(i, 80 + i % 50), 1) for i in range(240)]
    bad = [(1000 + i, " ".join(f"{word}###" for word in prose(i, 90).split()), 0) for i in range(80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    judged = {r.doc_id: r.kept for r in quality.judge(rows.drop("quality"), rows.select("doc_id", "quality")).collect()}
    assert all(judged[i] == bool(q) for i, _, q in good + bad)
    assert quality.keep_good(rows, rows).count() == len(good)


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages: line ends of the archive's own kind, headers inside the payload, several chunks.
    html = ["<p>a\r\n\r\nWARC/1.1\r\nb", "é" * 900, "é" * 900, "", None, "x", "x", "0\r\n\r\n", "y" * 64, "\r\n" * 70]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", text) for i, text in enumerate(html)] + [(None, None, "x")],
                                  "page_id long, url string, html string")
    for least in (0, 2):
        path = str(tmp_path / f"w{least}")
        warc.write_archive(pages, path, least_bytes=least, chunk_bytes=64)
        rows = warc.read_archive(spark, path).collect()
        last = {r.page_id: r for r in rows if r.is_last}
        assert len(last) == 11
        for i, text in enumerate(html):
            data = (text or "").encode()
            first = min(k for k, other in enumerate(html) if (other or "") == (text or ""))
            revisit = first != i and len(data) >= least
            assert last[i].payload_bytes == len(data)
            assert last[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (last[i].record_type, last[i].refers_to) == (("revisit", first) if revisit else ("response", None))
            if not revisit:
                parts = sorted((r.chunk, r.data) for r in rows if r.page_id == i)
                assert b"".join(part for _, part in parts) == data and all(len(part) <= 64 for _, part in parts)


def test_near_pairs_equal_those_of_all_pairs(spark, documents, texts):
    """No pair of different signature sets is lost, whatever their lengths."""
    base = [prose(900 + i, 60 + 50 * i).split() for i in range(4)]
    edited = [" ".join(words[:len(words) - cut]) for words in base for cut in range(0, 40, 4)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(
        [(1000 + i, text) for i, text in enumerate(edited)] + [(None, edited[0]), (1000, edited[-1])], "doc_id long, text string"))
    members = spotsigs.signature_classes(docs).collect()
    assert len(members) == len(texts) + len(edited) + 2
    sets = {r.class_id: frozenset(r.marks) for r in members}
    assert len(set(sets.values())) == len(sets)
    for near in (0.8, 0.5):
        expected = {}
        for left in sets:
            for right in sets:
                either = sets[left] | sets[right]
                if left < right and either and len(sets[left] & sets[right]) / len(either) >= near:
                    expected[left, right] = len(sets[left] & sets[right]) / len(either)
        found = [((min(r.left, r.right), max(r.left, r.right)), r.likeness) for r in spotsigs.near_pairs(docs, near).collect()]
        assert len(expected) > 10 and len(found) == len(expected) and dict(found) == expected


def test_balanced_shards(documents, texts):
    rows = shards.balanced_shards(documents, 4).collect()
    assert len(rows) == len(texts)
    of_text = defaultdict(set)
    sizes = Counter()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        of_text[data].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(found) == 1 for found in of_text.values())
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


@pytest.mark.parametrize("at_once", [37, 200_000])
def test_shards_hold_nearly_equal_bytes(spark, at_once):
    """Also when tasks difference few groups at a time."""
    docs = spark.range(4_000, numPartitions=3).select(
        F.col("id").alias("doc_id"), F.expr("repeat(chr(65 + id % 50), int(pmod(xxhash64(id), 3000)))").alias("text"))
    totals = [r.bytes for r in shards.balanced_shards(docs, 16, at_once).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(totals) == 16 and max(totals) - min(totals) <= 0.001 * sum(totals) / 16


def test_differencing_balances_sizes():
    draw = np.random.default_rng(4)
    sizes = draw.integers(1, 10_000, 3_000).tolist()
    shard_of = shards.difference([[(size, i)] for i, size in enumerate(sizes)], 16)
    totals = Counter()
    for i, size in enumerate(sizes):
        totals[shard_of[i]] += size
    assert len(shard_of) == 3_000 and max(totals.values()) - min(totals.values()) <= 10


def test_packed_documents(documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(documents, 512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (n, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes())) for n, at in enumerate(range(0, len(ids), 512))]
    for found in by_sequence.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert len(by_sequence) <= -(-total // 512) + 1


def test_plan_uses_every_piece_once_and_wastes_little():
    draw = np.random.default_rng(6)
    counts = {int(k): int(v) for k, v in zip(*np.unique(draw.integers(1, 2049, 20_000), return_counts=True))}
    plan = packing.best_plan(counts, 2048)
    used = Counter()
    for copies, lengths in plan:
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] += copies
    assert used == Counter(counts)
    assert sum(copies for copies, _ in plan) <= 1.01 * sum(k * v for k, v in counts.items()) / 2048


def test_two_shorter_pieces_fill_what_one_long_piece_leaves_open():
    plan = packing.best_plan({1000: 1000, 900: 1000, 524: 2000}, 2048)
    assert sum(copies for copies, _ in plan) == 1500
    draw = np.random.default_rng(8)
    counts = {int(k): int(v) for k, v in zip(*np.unique(draw.integers(300, 901, 400_000), return_counts=True))}
    plan = packing.best_plan(counts, 2048)
    used = Counter()
    for copies, lengths in plan:
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] += copies
    assert used == Counter(counts)
    assert sum(copies for copies, _ in plan) <= 1.01 * sum(k * v for k, v in counts.items()) / 2048


def test_token_rollup_follows_changes(spark, documents, tmp_path):
    counts = token_counts.count_tokens(documents).cache()
    rollup = str(tmp_path)
    half = counts.where("doc_id % 2 = 0")
    revised = half.withColumn("tokens", half.tokens + 5)
    assert token_counts.commit_batch(token_counts.inserts(counts), rollup, "a")
    for expected in (True, False):
        assert token_counts.commit_batch(token_counts.revisions(half, revised), rollup, "b") is expected
    token_counts.commit_batch(token_counts.deletes(counts.where("source is null")), rollup, "c")
    plain = Counter()
    for r in counts.where("source is not null").collect():
        plain[r.source] += r.tokens + 5 * (r.doc_id % 2 == 0)
    found = {r.source: r.tokens for r in token_counts.totals(spark, rollup).collect()}
    assert {k: v for k, v in found.items() if k} == plain


def test_interrupted_and_repeated_batches_count_once(spark, documents, tmp_path):
    counts = token_counts.inserts(token_counts.count_tokens(documents).cache())
    rollup = str(tmp_path)
    assert token_counts.totals(spark, rollup).count() == 0
    # What a caller leaves behind that stops before its marker, and one that commits between another's check and marker.
    counts.write.parquet(f"{rollup}/batches/run=a/attempt=lost")
    batches = token_counts._batches(spark, rollup)

    def late(path):
        assert token_counts.commit_batch(counts, rollup, "a")
        counts.write.parquet(path)
        return 1
    batches.write("a", late)
    assert not token_counts.commit_batch(counts, rollup, "a")
    assert token_counts.totals(spark, rollup).agg({"documents": "sum"}).first()[0] == documents.count()


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults, spread thinly over otherwise like texts.
    rows = [(i, prose(i, 120) if i % 4 else prose(i, 60) + " grubbelwurst " + prose(-i, 40) + " schnorkelpilz " + prose(i + 5, 9), int(i % 4 == 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[400:]) >= 190


def test_rates_meet_targets(spark):
    rows = [(i, prose(i, 100) + (" vile" * (i % 5 == 0)) + (" junk |" * (i % 7 == 0)), int(i % 7 > 0), int(i % 5 == 0)) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    weights = {"sound": 0.9, "rough": 0.06, "toxic": 0.04}
    rates = mixing.document_rates(docs, docs, weights).collect()
    assert min(r.rate for r in rates) >= 0
    totals = {name: sum(r.rate * r.tokens * r[name] for r in rates) for name in weights}
    for name, weight in weights.items():
        assert totals[name] / sum(totals.values()) == pytest.approx(weight, rel=0.01)
    kept = {r.doc_id for r in mixing.mix(docs, docs, weights).select("doc_id").collect()}
    assert sum(i in kept for i, _, q, t in rows if q and not t) > 0.97 * sum(q and not t for _, _, q, t in rows)
    assert sum(i in kept for i, _, _, t in rows if t) < 0.5 * sum(t for *_, t in rows)


def test_scarce_domains_are_repeated_to_meet_their_weights(spark):
    rows = [(i, prose(i, 100) + (" vile" * (i % 9 == 0)) + (" junk |" * (i % 9 == 1)), int(i % 9 != 1), int(i % 9 == 0)) for i in range(720)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    weights = {"sound": 0.6, "rough": 0.2, "toxic": 0.2}
    rates = mixing.document_rates(docs, docs, weights).collect()
    totals = {name: sum(r.rate * r.tokens * r[name] for r in rates) for name in weights}
    for name, weight in weights.items():
        assert totals[name] / sum(totals.values()) == pytest.approx(weight, rel=0.01)
    with pytest.warns(UserWarning, match="out of reach: .*toxic has"):
        rates = mixing.document_rates(docs, docs, {"sound": 0.56, "rough": 0.05, "toxic": 0.39}).collect()
    assert max(r.rate for r in rates) <= mixing.MOST_COPIES


def operators(spark, docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) quality", "cast(doc_id % 4 = 0 as int) toxic")
    return {
        "spotsigs": lambda: spotsigs.edited_fingerprints(docs), "simhash": lambda: simhash.near_duplicates(docs),
        "keep_one": lambda: simhash.keep_one(docs), "repeats": lambda: repeats.repeat_summary(docs),
        "remove_repeats": lambda: repeats.remove_repeats(docs), "quality": lambda: quality.judge(docs, labels),
        "keep_good": lambda: quality.keep_good(docs, labels), "shards": lambda: shards.balanced_shards(docs, 16),
        "packing": lambda: packing.pack_documents(docs), "rates": lambda: mixing.document_rates(docs, labels),
        "mix": lambda: mixing.mix(docs, labels), "tokens": lambda: token_counts.count_tokens(docs),
        "toxicity": lambda: toxicity.score(docs, toxicity.train(docs, labels))}


def test_odd_rows_are_all_kept(spark, odd_rows):
    total = odd_rows.count()
    counts = {name: run().count() for name, run in operators(spark, odd_rows).items()}
    for name in ("spotsigs", "simhash", "repeats", "remove_repeats", "quality", "shards", "rates", "tokens", "toxicity"):
        assert counts[name] == total, name


def test_empty_tables_give_no_rows(spark, empty):
    assert {name: run().count() for name, run in operators(spark, empty).items()} == dict.fromkeys(operators(spark, empty), 0)
