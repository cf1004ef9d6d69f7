"""Spellings of observer names.  All names here are made up for the test."""

from __future__ import annotations

from avitrend.operators import observers


def test_planted_spellings_meet_their_name(spark):
    usual = [(f"v{i}", "林大明、Ann Lee") for i in range(30)] + [(f"w{i}", "林大同") for i in range(20)]
    odd = [("x1", "林大朋,ann lee"), ("x2", "林 大明；AnnLee"), ("x3", "林明"), ("v0", "林中明"), ("x4", "Ann Lees"),
           ("x5", "林大"), ("x6", "、 、"), ("x7", None), ("gone", "林大日"), (None, "林大月")]
    records = spark.createDataFrame(usual + odd, "eventID string, recordedBy string")
    visits = records.select("eventID").where("eventID != 'gone'").distinct()
    found = {r.name: (r.visits, r.acceptedName, r.difference) for r in observers.observer_name_variants(visits, records).collect()}
    assert found == {
        "林大明": (30, "林大明", "none"), "Ann Lee": (30, "Ann Lee", "none"), "林大同": (20, "林大同", "none"),
        # One character from two names: the more visited one counts.
        "林大朋": (1, "林大明", "character"), "ann lee": (1, "Ann Lee", "spacing"), "林 大明": (1, "林大明", "spacing"),
        "AnnLee": (1, "Ann Lee", "spacing"), "Ann Lees": (1, "Ann Lee", "character"),
        # Too short to tell, and one who was out with the other.
        "林明": (1, "林明", "none"), "林大": (1, "林大", "none"), "林中明": (1, "林中明", "none")}
