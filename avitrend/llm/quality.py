"""Quality rules learned from labelled documents.

Sequential covering: a rule grows by adding the threshold that best separates
bad documents from good ones, is pruned on rows that did not grow it, and
covers what it catches; the next rule is grown for the rest.  All counting is
done by Spark over every labelled row, and the finished list is an ordered
conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import packed, unpacked
from avitrend.session import materialize

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Thresholds tried for each measure.
STEPS = 40
MAX_RULES = 12
MAX_CONDITIONS = 4
#: A rule must be right for this share of the documents it catches among those that prune it.
LEAST_PRECISION = 0.9


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def _gram_pairs() -> Column:
    """Hash and place of every window, sorted, where any hash occurs twice."""
    twice = F.size(F.array_distinct("_grams")) < F.size("_grams")
    pairs = F.transform("_grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))
    return F.when(twice, F.sort_array(pairs)).otherwise(F.array().cast("array<struct<gram:bigint,at:int>>"))


def _repeat_places() -> Column:
    """Places of windows whose hash stands next to an equal one."""
    def gram(i: Column) -> Column:
        return F.get("_pairs", i)["gram"]

    places = F.transform("_pairs", lambda pair, i: F.when(
        pair["gram"].eqNullSafe(gram(i - 1)) | pair["gram"].eqNullSafe(gram(i + 1)), pair["at"]))
    return F.sort_array(F.array_compact(places))


def _repeat_words() -> Column:
    """Words in repeated windows; each window adds those that the one before does not have."""
    return F.aggregate(
        "_places", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda state, at: F.struct(at.alias("last"), (state["words"] + F.least(F.lit(3), at - state["last"])).alias("words")),
        lambda state: state["words"])


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals.

    The statistics are one struct column ``stats``; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    grams = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    counted = (documents.withColumn("_words", words).withColumns({"_grams": grams, "_lines": lines})
               .withColumn("_pairs", _gram_pairs()).withColumn("_places", _repeat_places()))
    # A filter on an exploded column stays above it; pushed below, it would count everything again for each term.
    return counted.withColumn("stats", F.explode(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words().alias("n_repeat_words"),
        (F.length(text) - F.length(_without(text, CAPITALS))).cast("long").alias("n_capitals"),
    )))).drop("_words", "_grams", "_lines", "_pairs", "_places")


def base_failed(stats: str = "stats") -> Column:
    """Too short, or more than half of the words in repeated windows."""
    words = F.col(f"{stats}.n_words")
    return (words < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * words)


def measures(stats: str = "stats") -> dict[str, Column]:
    """What rules may test, all per word but for the number of words."""
    words = F.greatest(F.col(f"{stats}.n_words"), F.lit(1))
    return {"n_words": F.col(f"{stats}.n_words").cast("double")} | {
        name: F.col(f"{stats}.{name}") / words for name in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def test(self, values: dict[str, Column]) -> Column:
        value = values[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(rule: Rule, values: dict[str, Column]) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.test(values)
    return found


def _step(value: Column, cut: list[float]) -> Column:
    """How many thresholds lie below the value."""
    return F.size(F.filter(F.lit(cut).cast("array<double>"), lambda threshold: threshold < value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition with the greatest information gain until the rule is pure or nothing gains."""
    values = {name: F.col(name) for name in cuts}
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        kept = rows.where(_all(rule, values))
        steps = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(f"{name}_step").alias("step")) for name in cuts))
        found = (kept.select("bad", F.explode(steps).alias("at")).groupBy("at.measure", "at.step")
                 .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
        counts: dict[str, dict[int, tuple[int, int]]] = {}
        for row in found:
            counts.setdefault(row.measure, {})[row.step] = (row.bad, row.good)
        if not counts:
            return rule
        bad, good = (sum(pair[i] for pair in next(iter(counts.values())).values()) for i in (0, 1))
        if not bad or not good:
            return rule
        before, best = math.log(bad / (bad + good)), (0.0, None)
        for name, steps_found in sorted(counts.items()):
            low = [0, 0]
            for step, threshold in enumerate(cuts[name]):
                for i in (0, 1):
                    low[i] += steps_found.get(step, (0, 0))[i]
                for above, (b, g) in ((False, low), (True, (bad - low[0], good - low[1]))):
                    if b:
                        gain = b * (math.log(b / (b + g)) - before)
                        best = max(best, (gain, Condition(name, above, threshold)), key=lambda pair: pair[0])
        if best[1] is None:
            return rule
        rule = (*rule, best[1])
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """The start of the rule that is most often right on other rows, and how often it is."""
    values = {condition.measure: F.col(condition.measure) for condition in rule}
    sums = rows.agg(*(F.sum(F.when(_all(rule[:n], values), F.col("bad")).otherwise(0)).alias(f"bad{n}") for n in range(1, len(rule) + 1)),
                    *(F.sum(F.when(_all(rule[:n], values), 1).otherwise(0)).alias(f"all{n}") for n in range(1, len(rule) + 1))).first()
    precision = [((sums[f"bad{n}"] or 0) + 1) / ((sums[f"all{n}"] or 0) + 1) if sums[f"bad{n}"] else 0.0 for n in range(1, len(rule) + 1)]
    n = max(range(len(rule)), key=lambda i: (round(precision[i], 3), -i))
    return rule[:n + 1], precision[n]


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn an ordered list of rules for bad documents.

    ``statistics`` has doc_id and stats, ``labels`` doc_id and quality (1 good,
    0 bad).  Documents that fail the base rules take no part.  Where a doc_id
    has several labels, the lowest counts.  Without labels, or with one kind
    only, the list is empty.
    """
    own = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).cast("int").alias("bad"))
    rows = materialize(statistics.where(~base_failed()).select("doc_id", *(v.alias(k) for k, v in measures().items()))
                       .join(own, "doc_id").withColumn("grows", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0), "quality-rows")
    names = list(measures())
    levels = [i / STEPS for i in range(1, STEPS)]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(name, levels).alias(name) for name in names)).collect()
    cuts = {name: sorted({float(value) for row in found for value in row[name] or []}) for name in names}
    rows = materialize(rows.withColumns({f"{name}_step": _step(F.col(name), cut) for name, cut in cuts.items()}), "quality-steps")
    rules: list[Rule] = []
    left = rows
    while found and len(rules) < MAX_RULES:
        rule = _grow(left.where("grows"), cuts)
        if not rule:
            break
        rule, precision = _prune(left.where("not grows"), rule)
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left = left.where(~_all(rule, {name: F.col(name) for name in names}))
    return rules


def rule_number(rules: list[Rule], stats: str = "stats") -> Column:
    """The number of the first rule that catches a document, from 1; null if none does."""
    verdict = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        verdict = verdict.when(_all(rule, measures(stats)), number)
    return verdict


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, stats, base_failed, rule and kept of every document.

    A null text has no words and fails.  All rows are kept, also those with
    null or repeated doc_ids.  An empty table gives no rows.
    """
    statistics = materialize(text_statistics(documents.select("doc_id", "text")).drop("text"), "text-statistics")
    rules = learn_rules(statistics, labels)
    judged = statistics.withColumns({"base_failed": base_failed(), "rule": rule_number(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the rules learned from ``labels``.

    A null text has no words and goes.  Rows that repeat a document are judged
    alike.  An empty table stays empty, and without labels only the base rules count.
    """
    labelled = labels.where("quality is not null").select("doc_id").distinct()
    rules = learn_rules(text_statistics(documents.select("doc_id", "text").join(labelled, "doc_id", "left_semi")).drop("text"), labels)
    judged = text_statistics(packed(documents, "doc_id", "text")).where(~base_failed() & rule_number(rules).isNull())
    return unpacked(judged, documents.columns, "doc_id", "text")
