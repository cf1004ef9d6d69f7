"""Mixing documents to target weights through soft membership in domains.

A classifier learned from labelled documents gives every document a chance
for each domain.  Each document then gets a rate, how often it is to be used,
such that the expected tokens of all domains match their targets.  Both steps
are DataFrame operations; only sums over all documents reach the driver.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import packed, unpacked
from avitrend.session import materialize

#: Shares of the mixed tokens: sound prose, prose of low quality, toxic prose.
WEIGHTS = {"sound": 0.97, "rough": 0.02, "toxic": 0.01}

#: Labelled documents that the classifier learns from at most, taken by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
#: Words that the classifier knows at most, and how unevenly they must be spread over the domains.
VOCABULARY = 600
LEAST_SURPRISE = 20.0
#: Gradient steps, and the share of a target that may be left open.
STEPS = 30
TOLERANCE = 1e-6
#: How often a document is used at most; more repeats teach a model little.
MOST_COPIES = 4.0
#: The share of its target by which a domain may miss it without a warning.
MISSED = 0.01


def domain() -> Column:
    """The domain of a labelled document."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").otherwise("sound")


def _all_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _words(words: Column) -> Column:
    """The distinct words of a text, and one more that tells how varied they are."""
    distinct = F.array_distinct(words)
    varied = F.concat(F.lit(" varied "), F.floor(10 * F.size(distinct) / F.greatest(F.size(words), F.lit(1))).cast("string"))
    return F.concat(distinct, F.array(varied))


def _add_item(i: int):
    return lambda total, items: total + items[i]


def memberships(documents: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """doc_id, tokens (words) and chances: a chance for each of ``domains``.

    The chances follow Bayes' rule over the words that tell domains apart
    best.  Where no label is known all domains are equally likely.
    """
    sample = (labels.where("quality is not null or toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
              .select("doc_id", domain().alias("domain")))
    text = F.coalesce("text", F.lit(""))
    labelled = materialize(documents.select("doc_id", text.alias("text")).join(F.broadcast(sample), "doc_id")
                           .select("domain", _all_words(F.col("text")).alias("words"))
                           .select("domain", _words(F.col("words")).alias("words")), "mixing-training")
    sizes = {row.domain: row["count"] for row in labelled.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    hits = [F.sum((F.col("domain") == name).cast("long")).alias(name) for name in domains]

    every = sum((F.col(name) for name in domains), F.lit(0))

    def surprise(name: str) -> Column:
        """How far a domain's share of a word's documents is from its share of all, squared."""
        expected = every * (sizes.get(name, 0) + 0.5) / (total + 1.0)
        return (F.col(name) - expected) ** 2 / expected

    telling = F.greatest(*map(surprise, domains))
    known = (labelled.select("domain", F.explode("words").alias("word")).groupBy("word").agg(*hits)
             .where((every >= 5) & (telling > LEAST_SURPRISE)).orderBy(F.desc(telling), "word").limit(VOCABULARY)
             .select("word", F.array(*((F.col(name) + 0.5) / (sizes.get(name, 0) + 1.0) for name in domains)).alias("shares")).collect())
    words = F.col("_words")
    counted = documents.select("doc_id", _all_words(text).alias("_all")).select(
        "doc_id", F.size("_all").cast("long").alias("tokens"), _words(F.col("_all")).alias("_words"))
    scores = [F.lit(0.0) for _ in domains]
    if known:
        # A text starts as if it had none of the words, and each word that it has corrects that.
        logs = F.create_map(*(part for row in known for part in (
            F.lit(row.word), F.array(*(F.lit(math.log(share / (1 - share))) for share in row.shares)))))
        none = [math.log((sizes.get(name, 0) + 1) / (total + len(domains))) + sum(math.log(1 - row.shares[i]) for row in known)
                for i, name in enumerate(domains)]
        counted = counted.withColumn("_logs", F.transform(F.array_intersect(words, F.array(*(F.lit(row.word) for row in known))), lambda word: logs[word]))
        scores = [F.aggregate("_logs", F.lit(start), _add_item(i)) for i, start in enumerate(none)]
    scored = counted.withColumn("_scores", F.array(*scores))
    odds = scored.withColumn("_odds", F.transform("_scores", lambda score: F.exp(score - F.array_max("_scores"))))
    share = F.aggregate("_odds", F.lit(0.0), lambda sum_, odd: sum_ + odd)
    return odds.withColumn("_sum", share).select("doc_id", "tokens", F.transform("_odds", lambda odd: odd / F.col("_sum")).alias("chances"))


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solve a small system of equations by elimination."""
    rows = [[*line, value] for line, value in zip(matrix, right)]
    size = len(rows)
    for i in range(size):
        pivot = max(range(i, size), key=lambda k: abs(rows[k][i]))
        rows[i], rows[pivot] = rows[pivot], rows[i]
        for k in range(size):
            if k != i:
                factor = rows[k][i] / rows[i][i]
                rows[k] = [a - factor * b for a, b in zip(rows[k], rows[i])]
    return [row[size] / row[i] for i, row in enumerate(rows)]


def document_rates(documents: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """How often to use each document so that domains get their target tokens.

    The domain with the greatest weight keeps its tokens, and the others get
    theirs in proportion; documents of scarce domains have rates above one.
    Rates start at one and follow the gradient of the squared distance from
    the targets, scaled by the tokens that domains share, and are held between
    zero and ``MOST_COPIES``.  A warning names the domains whose targets
    cannot be reached so.

    Returns doc_id, tokens, a column with the chance of each domain, and rate.
    A null text has no tokens.  All rows are kept, also those with null or
    repeated doc_ids.  An empty table gives no rows.
    """
    weights = weights or WEIGHTS
    domains = list(weights)
    members = materialize(memberships(documents, labels, domains), "memberships").select(
        "doc_id", "tokens", *(F.col("chances")[i].alias(name) for i, name in enumerate(domains)))
    have = members.agg(*(F.sum(F.col("tokens") * F.col(name)).alias(name) for name in domains)).first()
    have = {name: have[name] or 0.0 for name in domains}
    lead = max(weights, key=weights.get)
    target = {name: have[lead] * weights[name] / weights[lead] for name in domains}
    rate = best = F.lit(1.0)
    least, reached = math.inf, target
    total = sum(have.values())
    for _ in range(STEPS if total else 0):
        active = ((F.col("_rate") > 0) & (F.col("_rate") < MOST_COPIES)).cast("int")
        sums = members.withColumn("_rate", rate).agg(
            *(F.sum(F.col("_rate") * F.col("tokens") * F.col(name)).alias(name) for name in domains),
            *(F.sum(active * F.col("tokens") * F.col(a) * F.col(b)).alias(f"{a} {b}")
              for i, a in enumerate(domains) for b in domains[i:])).first()
        gap = [sums[name] - target[name] for name in domains]
        if (distance := sum(value ** 2 for value in gap)) < least:
            best, least, reached = rate, distance, {name: sums[name] for name in domains}
        if max(map(abs, gap)) <= TOLERANCE * total:
            break
        shared = [[sums[f"{domains[min(i, k)]} {domains[max(i, k)]}"] + (1e-6 * total if i == k else 0.0)
                   for k in range(len(domains))] for i in range(len(domains))]
        step = _solve(shared, gap)
        moved = rate - sum((F.col(name) * size for name, size in zip(domains, step)), F.lit(0.0))
        rate = F.least(F.lit(MOST_COPIES), F.greatest(F.lit(0.0), moved))
    missed = [f"{name} has {reached[name]:.0f} of {target[name]:.0f} tokens" for name in domains
              if abs(reached[name] - target[name]) > MISSED * target[name]]
    if missed:
        warnings.warn(f"mixture targets out of reach: {', '.join(missed)}", stacklevel=2)
    return members.withColumn("rate", best)


def mix(documents: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents, each as often as its rate says.

    The fraction of a rate is the chance of one more copy, drawn by a hash of
    doc_id, so a document gets the same draw each time.  Rows that repeat a
    doc_id share the mean of their rates; those without doc_id stay as they are.
    An empty table stays empty.
    """
    rates = document_rates(documents, labels, weights).groupBy("doc_id").agg(F.avg("rate").alias("_rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.coalesce(F.floor(F.col("_rate") + draw), F.lit(1)).cast("int")
    copied = packed(documents, "doc_id").join(rates, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return unpacked(copied, documents.columns, "doc_id")
