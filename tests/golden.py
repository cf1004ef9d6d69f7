"""A small hand-checked census: 13 visits, 14 taxon records, six sites.

All rows are made up for the tests.  Expected results were worked out by
hand from the rules in the operator docstrings.
"""

from __future__ import annotations

import datetime as dt

from avitrend.sources.tables import EVENT_COLUMNS, OCCURRENCE_COLUMNS

STAMP = dt.datetime(2020, 1, 1)


def events(spark):
    rows = [
        (1, "e01", "B4", "2010/1/5", "60 observer-minutes"),
        (2, "e02", "B4", "2010/02/05", "90 observer-minutes"),
        (3, "e03", "B4", "2011/1/5", "60 observer-minutes"),
        (4, "e04", "B4A", "2011/7/5", "45 observer-minutes"),
        (5, "e05", "B4A", "2013/1/5", "30 observer-minutes"),
        (6, "e06", "B4A", "2014/1/5", "30 observer-minutes"),
        (7, "e07", "M7", "2010/1/6", "20"),
        (8, "e08", "M7A", "2011/1/6", "1 hour"),
        (9, "e09", "M7B", "2012/1/6", "20 observer-minutes"),
        (10, "e10", "M7B", "2013/1/6", "20 observer-minutes"),
        (11, "e11", "S2", "2010/1/7", "10 observer-minutes"),
        (12, "e12", "S2", "2011/1/7", "10 observer-minutes"),
        (13, "e13", "S2", "2012/1/7", "10 observer-minutes"),
    ]
    full = [(ln, eid, loc, date, effort, 10.0, "hectare", 23.125, 120.125, 100.0, None, STAMP)
            for ln, eid, loc, date, effort in rows]
    return spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in EVENT_COLUMNS))


def occurrences(spark):
    rows = [
        (1, "o01", "e01", "甲、乙", 4, "Avis prima", "一號鳥"),
        (2, "o02", "e01", "甲", 2, "Avis prima", "一號鳥"),
        (3, "o03", "e02", "甲、乙、甲", 5, "Avis secunda", "二號鳥"),
        (4, "o04", "e03", "甲、", 6, "Avis prima", "一號鳥"),
        (5, "o05", "e04", "甲、乙", 12, "Avis prima", "一號鳥"),
        (6, "o06", "e05", "", 3, "Avis prima", "一號鳥"),
        (7, "o07", "e06", None, 6, "Avis prima", "一號鳥"),
        (8, "o08", "e07", "甲", 0, "Avis prima", "一號鳥"),
        (9, "o09", "e08", "甲", None, "Avis prima", "一號鳥"),
        (10, "o10", "e08", "甲", 7, "Avis prima", "一號鳥"),
        (11, "o11", "e09", "甲", 4, "Avis prima", "一號鳥"),
        (12, "o12", "e10", "甲", 10, "Avis prima", "一號鳥"),
        (13, "o13", "e11", "甲", 8, "Avis prima", "一號鳥"),
        (14, "o14", "e12", "甲", 9, "Avis prima", "一號鳥"),
    ]
    full = [(*r, STAMP, None) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in OCCURRENCE_COLUMNS))


def aliases(spark):
    return spark.createDataFrame([("M7A", "M7"), ("M7B", "M7"), ("B4A", "B4"), ("B5A", "B5")],
                                 "locationID string, sampleAreaID string")


def history(spark):
    # The last two overlap in 2012, where the later one counts.
    rows = [(1, "B4", 2011, 2012, "B4 north"), (2, "B4", 2013, None, "B4 south"),
            (3, "M7", 2011, 2012, "M7 pond"), (4, "M7", 2012, None, "M7 bank")]
    return spark.createDataFrame(
        rows, "ruleOrder int, sampleAreaID string, fromYear int, toYear int, "
              "verbatimSiteNames string")


SITE_HABITATS = [("B4", "Reed bed"), ("B4A", "Reed bed"), ("M7", "Dune slack"),
                 ("M7A", "Dune slack"), ("M7B", "Creek"), ("S2", "Saltmarsh")]


def habitats(spark):
    return spark.createDataFrame(SITE_HABITATS, "locationID string, targetHabitatScope string")


def habitat_labels(spark, n=6):
    labels = [h for _, h in SITE_HABITATS][:n]
    return spark.createDataFrame(list(enumerate(labels, start=1)),
                                 "position int, targetHabitatScope string")


# eventID -> (sampleAreaID, num_observer, eventDurationValue, targetHabitatScope)
EXPECTED_SURVEY = {
    "e01": ("B4", 2, 30.0, "Reed bed"),
    "e02": ("B4", 2, 45.0, "Reed bed"),
    "e03": ("B4", 1, 60.0, "Reed bed"),
    "e04": ("B4", 2, 22.5, "Reed bed"),
    "e05": ("B4", 0, None, "Reed bed"),
    "e06": ("B4", 1, 30.0, "Reed bed"),
    "e07": ("M7", 1, 20.0, "Dune slack"),
    "e08": ("M7", 1, None, "Dune slack"),
    "e09": ("M7", 1, 20.0, "Creek"),
    "e10": ("M7", 1, 20.0, "Creek"),
    "e11": ("S2", 1, 10.0, "Saltmarsh"),
    "e12": ("S2", 1, 10.0, "Saltmarsh"),
    "e13": ("S2", None, None, "Saltmarsh"),
}

# (year, area, common name) -> (rawEventID, yearSurveyCount, value, site label, occID)
EXPECTED_TREND = {
    (2010, "B4", "一號鳥"): ("e01;e01", 1, 6.0, "B4", "2010_B4_一號鳥"),
    (2010, "B4", "二號鳥"): ("e02", 1, 5.0, "B4", "2010_B4_二號鳥"),
    (2011, "B4", "一號鳥"): ("e03;e04", 2, 9.0, "B4 north", "2011_B4_一號鳥"),
    (2013, "B4", "一號鳥"): ("e05", 1, 3.0, "B4 south", "2013_B4_一號鳥"),
    (2014, "B4", "一號鳥"): ("e06", 1, 6.0, "B4 south", "2014_B4_一號鳥"),
    (2010, "M7", "一號鳥"): ("e07", 1, 0.0, "M7", "2010_M7_一號鳥"),
    (2011, "M7", "一號鳥"): ("e08;e08", 1, None, "M7 pond", "2011_M7_一號鳥"),
    (2012, "M7", "一號鳥"): ("e09", 1, 4.0, "M7 bank", "2012_M7_一號鳥"),
    (2013, "M7", "一號鳥"): ("e10", 1, 10.0, "M7 bank", "2013_M7_一號鳥"),
    (2010, "S2", "一號鳥"): ("e11", 1, 8.0, "S2", "2010_S2_一號鳥"),
    (2011, "S2", "一號鳥"): ("e12", 1, 9.0, "S2", "2011_S2_一號鳥"),
    (2012, "S2", None): ("e13", 1, None, "S2", "2012_S2_NA"),
}

# (area, year) -> (value, percentage) in the panel of 一號鳥
EXPECTED_PANEL = {
    ("B4", 2010): (6.0, 100.0), ("B4", 2011): (9.0, 150.0), ("B4", 2012): (0.0, 0.0),
    ("B4", 2013): (3.0, 50.0), ("B4", 2014): (6.0, 100.0),
    ("M7", 2010): (0.0, 0.0), ("M7", 2011): (0.0, 0.0), ("M7", 2012): (4.0, 100.0),
    ("M7", 2013): (10.0, 250.0), ("M7", 2014): (0.0, 0.0),
    ("S2", 2010): (0.0, 0.0), ("S2", 2011): (0.0, 0.0), ("S2", 2012): (0.0, 0.0),
    ("S2", 2013): (0.0, 0.0), ("S2", 2014): (0.0, 0.0),
}
