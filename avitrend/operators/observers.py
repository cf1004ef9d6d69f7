"""Observer names that mean the same person, so that each is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.session import materialize

#: What stands between names in delivered lists.
SEPARATORS = "[、,，;；]"

#: Names shorter than this are too alike to be told from misspellings.
SHORTEST_MISSPELT = 3


def _with_one_character_less(name: str) -> F.Column:
    """``name`` and what is left of it without each of its characters; names one edit apart share one of these."""
    places = F.sequence(F.lit(1), F.length(name))
    return F.array_distinct(F.array_append(F.transform(places, lambda at: F.concat(
        F.substring(name, F.lit(1), at - 1), F.substring(F.col(name), at + 1, F.length(name)))), F.col(name)))


def observer_name_variants(visits: DataFrame, records: DataFrame, times_rarer: int = 10) -> DataFrame:
    """Every delivered spelling of an observer's name with the accepted one.

    Spellings that differ in case or white space only are one name
    (``difference`` is ``'spacing'``).  A name is taken for a misspelling of
    another (``'character'``) if both have three characters or more, one edit
    turns one into the other, the other was on ``times_rarer`` times as many
    visits, and the two never met on a visit.  Among several the most visited
    counts.  A misspelling never stands for others.  ``visits`` are those that
    name the spelling; other names are their own accepted ones (``'none'``).
    """
    lists = records.where("recordedBy is not null").select("eventID", "recordedBy").distinct()
    named = materialize(
        lists.join(visits.select("eventID"), "eventID", "left_semi")
        .select("eventID", F.explode(F.split("recordedBy", SEPARATORS)).alias("name"))
        .withColumn("person", F.lower(F.regexp_replace("name", r"[\s\p{Z}]+", "")))
        .where("person != ''").distinct(), "observer-names")
    spelled = named.groupBy("person", "name").agg(F.count(F.lit(1)).alias("visits"))
    usual = spelled.groupBy("person").agg(F.min_by("name", F.struct(-F.col("visits"), F.col("name"))).alias("usual"))
    present = named.select("eventID", "person").distinct()

    keyed = (present.groupBy("person").agg(F.count(F.lit(1)).alias("seen")).where(F.length("person") >= SHORTEST_MISSPELT)
             .select("person", "seen", F.explode(_with_one_character_less("person")).alias("key")))
    others = keyed.withColumnsRenamed({"person": "other", "seen": "otherSeen"})
    alike = materialize(keyed.join(others, "key").where(
        (F.col("seen") * times_rarer <= F.col("otherSeen")) & (F.levenshtein("person", "other") == 1))
        .select("person", "other", "otherSeen").distinct(), "observer-pairs")
    met = (alike.select("person", "other").join(present, "person")
           .join(present.withColumnRenamed("person", "other"), ["eventID", "other"]).select("person", "other"))
    misspelt = alike.join(met, ["person", "other"], "left_anti")
    right = (misspelt.join(misspelt.select(F.col("person").alias("other")), "other", "left_anti")
             .groupBy("person").agg(F.min_by("other", F.struct(-F.col("otherSeen"), F.col("other"))).alias("right")))

    accepted = (spelled.join(right, "person", "left").withColumn("accepted", F.coalesce("right", "person"))
                .join(usual.withColumnRenamed("person", "accepted"), "accepted"))
    return accepted.select(
        "name", "visits", F.col("usual").alias("acceptedName"),
        F.when(F.col("right").isNotNull(), "character").when(F.col("name") != F.col("usual"), "spacing")
        .otherwise("none").alias("difference"))
