"""Reference statements of the jobs in plain SQL (DuckDB dialect).

Each constant states what one job returns, written independently of the
DataFrame code, over views named like the delivered tables (``dwc_event``,
``dwc_occurrence``, ``dwc_measurement``, ``site_alias``, ``site_history``,
``site_habitat``, ``habitat_label``).  The tests run both and compare rows.
Shared steps are common table expressions combined by :func:`_with`.
"""

from __future__ import annotations

from avitrend.constants import (
    DEFAULT_PROJECT_NAME,
    DEFAULT_PUBLISHED,
    EXCLUDED_TAXONOMIC_SCOPE,
    TARGET_TAXONOMIC_SCOPE,
    TREND_INDEX_TYPE,
    TREND_TAXON_RANK,
)


def _clean(col: str) -> str:
    """Trim ASCII spaces and tabs; the text NA becomes null."""
    t = f"trim({col}, ' ' || chr(9))"
    return f"CASE WHEN {t} = 'NA' THEN NULL ELSE {t} END"


def _date_part(col: str, i: int) -> str:
    p = f"string_split({col}, '/')[{i}]"
    return f"CASE WHEN regexp_full_match({p}, '[0-9]+') THEN TRY_CAST({p} AS INTEGER) END"


def _effort(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+(\\.[0-9]+)?( observer-minutes)?') "
            f"THEN CAST(regexp_extract({col}, '^[0-9]+(\\.[0-9]+)?', 0) AS DOUBLE) END")


def _observers(col: str) -> str:
    parts = f"string_split({col}, '、')"
    kept = (f"CASE WHEN {parts}[-1] = '' THEN list_slice({parts}, 1, len({parts}) - 1) "
            f"ELSE {parts} END")
    return f"CAST(CASE WHEN {col} IS NULL THEN 1 ELSE len(list_distinct({kept})) END AS BIGINT)"


def _key(*cols: str) -> str:
    return "concat_ws('_', " + ", ".join(
        f"coalesce(CAST({c} AS VARCHAR), 'NA')" for c in cols) + ")"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes) + "\n" + body


EV = ("ev", f"""
  SELECT lineNumber, {_clean('eventID')} AS eventID, {_clean('locationID')} AS locationID,
         {_clean('eventDate')} AS eventDate, {_clean('samplingEffort')} AS samplingEffort,
         sampleSizeValue, {_clean('sampleSizeUnit')} AS sampleSizeUnit,
         decimalLatitude, decimalLongitude, coordinateUncertaintyInMeters,
         {_clean('eventRemarks')} AS eventRemarks, modified
  FROM dwc_event""")

OC = ("oc", f"""
  SELECT lineNumber, {_clean('occurrenceID')} AS occurrenceID, {_clean('eventID')} AS eventID,
         {_clean('recordedBy')} AS recordedBy, individualCount,
         {_clean('scientificName')} AS scientificName, {_clean('vernacularName')} AS vernacularName,
         modified, {_clean('occurrenceRemarks')} AS occurrenceRemarks
  FROM dwc_occurrence""")

VISITS = ("visits", """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY eventID
                                 ORDER BY modified DESC NULLS LAST, lineNumber) AS rn
    FROM ev WHERE eventID IS NOT NULL) WHERE rn = 1""")

RECS = ("recs", """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY occurrenceID
                                 ORDER BY modified DESC NULLS LAST, lineNumber) AS rn
    FROM oc WHERE occurrenceID IS NOT NULL) WHERE rn = 1""")

ALIAS = ("alias", f"SELECT {_clean('locationID')} AS locationID, "
                  f"{_clean('sampleAreaID')} AS sampleAreaID FROM site_alias")

HABITAT = ("habitat", f"SELECT {_clean('locationID')} AS locationID, "
                      f"{_clean('targetHabitatScope')} AS targetHabitatScope FROM site_habitat")

RULES = ("rules", f"""
  SELECT ruleOrder, {_clean('sampleAreaID')} AS sampleAreaID, fromYear, toYear,
         {_clean('verbatimSiteNames')} AS verbatimSiteNames FROM site_history""")

AREA_V = ("area_v", f"""
  SELECT v.eventID, v.lineNumber, v.locationID, v.eventDate, v.samplingEffort,
         coalesce(a.sampleAreaID, v.locationID) AS sampleAreaID,
         v.locationID AS verbatimSiteNames,
         {_date_part('v.eventDate', 1)} AS year, {_date_part('v.eventDate', 2)} AS month,
         {_date_part('v.eventDate', 3)} AS day,
         v.sampleSizeValue, v.sampleSizeUnit
  FROM visits v LEFT JOIN alias a ON a.locationID = v.locationID""")

OBS = ("obs", f"""
  SELECT eventID, {_observers('recordedBy')} AS num_observer FROM (
    SELECT eventID, recordedBy,
           row_number() OVER (PARTITION BY eventID ORDER BY lineNumber) AS rn
    FROM recs WHERE eventID IS NOT NULL) WHERE rn = 1""")

SURVEY = ("survey", f"""
  SELECT s.eventID, s.sampleAreaID, s.verbatimSiteNames,
         {_q(TARGET_TAXONOMIC_SCOPE)} AS targetTaxonomicScope,
         {_q(EXCLUDED_TAXONOMIC_SCOPE)} AS excludedTaxonomicScope,
         s.sampleSizeValue AS geospatialScopeAreaValue,
         s.sampleSizeUnit AS geospatialScopeAreaUnit,
         s.sampleSizeValue AS totalAreaSampledValue,
         s.sampleSizeUnit AS totalAreaSampledUnit,
         CASE WHEN o.num_observer <> 0
              THEN {_effort('s.samplingEffort')} / CAST(o.num_observer AS DOUBLE) END
           AS eventDurationValue,
         'minutes' AS eventDurationUnit,
         s.year, s.month, s.day,
         {_effort('s.samplingEffort')} AS samplingEffortValue,
         'observer-minutes' AS samplingEffortUnit,
         h.targetHabitatScope,
         CAST(NULL AS VARCHAR) AS excludedHabitatScope,
         o.num_observer
  FROM area_v s LEFT JOIN obs o ON o.eventID = s.eventID
       LEFT JOIN habitat h ON h.locationID = s.verbatimSiteNames""")

PAIRS = ("pairs", """
  SELECT s.eventID, s.lineNumber AS visitLine, s.year, s.month, s.sampleAreaID,
         r.lineNumber AS recordLine, r.occurrenceID, r.individualCount,
         r.scientificName, r.vernacularName
  FROM area_v s LEFT JOIN recs r ON r.eventID = s.eventID""")

GROUPS = ("groups", """
  SELECT year, sampleAreaID, scientificName, vernacularName,
         CAST(count(DISTINCT eventID) AS BIGINT) AS yearSurveyCount,
         CASE WHEN count(individualCount) = count(*)
              THEN CAST(sum(individualCount) AS DOUBLE)
                   / CAST(count(DISTINCT eventID) AS DOUBLE) END AS trendIndexValue,
         string_agg(eventID, ';' ORDER BY visitLine, recordLine) AS rawEventID,
         CAST(count(DISTINCT month) AS BIGINT) AS numOfMonth
  FROM pairs GROUP BY year, sampleAreaID, scientificName, vernacularName""")

AREA_YEARS = ("area_years", "SELECT DISTINCT sampleAreaID, year FROM area_v")

LABELS = ("labels", """
  SELECT ay.sampleAreaID, ay.year,
         coalesce((SELECT arg_max(r.verbatimSiteNames, r.ruleOrder) FROM rules r
                   WHERE r.sampleAreaID = ay.sampleAreaID AND r.fromYear <= ay.year
                     AND (r.toYear IS NULL OR ay.year <= r.toYear)),
                  ay.sampleAreaID) AS verbatimSiteNames
  FROM area_years ay""")


def _trend_cte(project_name: str, history: bool) -> tuple[str, str]:
    label = "l.verbatimSiteNames" if history else "g.sampleAreaID"
    join = ("LEFT JOIN labels l ON l.sampleAreaID IS NOT DISTINCT FROM g.sampleAreaID "
            "AND l.year IS NOT DISTINCT FROM g.year") if history else ""
    return ("trend", f"""
  SELECT g.year, g.sampleAreaID, g.scientificName, g.vernacularName, g.rawEventID,
         g.yearSurveyCount, g.trendIndexValue, {_q(TREND_INDEX_TYPE)} AS trendIndexType,
         {_key('g.year', 'g.sampleAreaID')} AS trendEventID,
         {_key('g.year', 'g.sampleAreaID', 'g.vernacularName')} AS occID,
         {_key('g.sampleAreaID', 'g.vernacularName')} AS timeID,
         {_q(project_name)} AS projectName,
         {_q(TARGET_TAXONOMIC_SCOPE)} AS targetTaxonomicScope,
         {_q(EXCLUDED_TAXONOMIC_SCOPE)} AS excludedTaxonomicScope,
         {_q(TREND_TAXON_RANK)} AS trendTaxonRank,
         {label} AS verbatimSiteNames
  FROM groups g {join}""")


TREND_BASE = [EV, OC, VISITS, RECS, ALIAS, AREA_V, PAIRS, GROUPS, AREA_YEARS, RULES, LABELS,
              _trend_cte(DEFAULT_PROJECT_NAME, True)]

TREND_COLUMNS = ("year, sampleAreaID, scientificName, vernacularName, rawEventID, "
                 "yearSurveyCount, trendIndexValue, trendIndexType, trendEventID, occID, "
                 "timeID, projectName, targetTaxonomicScope, excludedTaxonomicScope, "
                 "trendTaxonRank, verbatimSiteNames")

SURVEY_COLUMNS = ("eventID, sampleAreaID, verbatimSiteNames, targetTaxonomicScope, "
                  "excludedTaxonomicScope, geospatialScopeAreaValue, geospatialScopeAreaUnit, "
                  "totalAreaSampledValue, totalAreaSampledUnit, eventDurationValue, "
                  "eventDurationUnit, year, month, day, samplingEffortValue, "
                  "samplingEffortUnit, targetHabitatScope, excludedHabitatScope")

SURVEY_BASE = [EV, OC, VISITS, RECS, ALIAS, HABITAT, AREA_V, OBS, SURVEY]

# Series statistics, year spine and panel over the trend CTE.
STATS = ("stats", """
  SELECT t.sampleAreaID, t.vernacularName, CAST(count(*) AS BIGINT) AS N,
         max(b.year) AS baselineYear, max(b.trendIndexValue) AS baselineValue
  FROM trend t LEFT JOIN (
    SELECT * FROM (
      SELECT sampleAreaID, vernacularName, year, trendIndexValue,
             row_number() OVER (PARTITION BY sampleAreaID, vernacularName
                                ORDER BY year, scientificName NULLS LAST) AS rn
      FROM trend
      WHERE year IS NOT NULL AND trendIndexValue IS NOT NULL AND trendIndexValue <> 0)
    WHERE rn = 1) b
    ON b.sampleAreaID IS NOT DISTINCT FROM t.sampleAreaID
   AND b.vernacularName IS NOT DISTINCT FROM t.vernacularName
  GROUP BY t.sampleAreaID, t.vernacularName""")

YEARS = ("years", """
  SELECT CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS year
  FROM (SELECT min(year) AS lo, max(year) AS hi FROM trend) WHERE lo IS NOT NULL""")


def _panel_cte(min_records: int = 3) -> tuple[str, str]:
    return ("panel", f"""
  SELECT y.year, a.sampleAreaID, n.vernacularName,
         {_key('y.year', 'a.sampleAreaID', 'n.vernacularName')} AS occID,
         CASE WHEN coalesce(s.N, 0) >= {min_records}
              THEN {_key('y.year', 'a.sampleAreaID')} END AS trendEventID,
         t.scientificName, t.rawEventID,
         CASE WHEN coalesce(s.N, 0) >= {min_records}
              THEN coalesce(t.trendIndexValue, 0.0) ELSE 0.0 END AS trendIndexValue,
         t.trendIndexType,
         CASE WHEN coalesce(s.N, 0) >= {min_records}
              THEN coalesce(t.trendIndexValue, 0.0) / s.baselineValue * 100.0
              ELSE 0.0 END AS trendIndexPercentage
  FROM (SELECT DISTINCT vernacularName FROM trend WHERE vernacularName IS NOT NULL) n
  CROSS JOIN (SELECT DISTINCT sampleAreaID FROM trend) a
  CROSS JOIN years y
  LEFT JOIN stats s ON s.sampleAreaID IS NOT DISTINCT FROM a.sampleAreaID
                   AND s.vernacularName = n.vernacularName
  LEFT JOIN trend t ON coalesce(s.N, 0) >= {min_records}
                   AND t.sampleAreaID IS NOT DISTINCT FROM a.sampleAreaID
                   AND t.vernacularName = n.vernacularName AND t.year = y.year""")


PANEL_BASE = TREND_BASE + [STATS, YEARS, _panel_cte()]
PANEL_COLUMNS = ("year, sampleAreaID, vernacularName, occID, trendEventID, scientificName, "
                 "rawEventID, trendIndexValue, trendIndexType, trendIndexPercentage")

SPINE = ("spine", f"""
  SELECT s.sampleAreaID, s.vernacularName, y.year,
         {_key('y.year', 's.sampleAreaID', 's.vernacularName')} AS occID,
         {_key('y.year', 's.sampleAreaID')} AS trendEventID
  FROM stats s CROSS JOIN years y WHERE s.N >= 3""")

FILLED = ("filled", """
  SELECT sp.sampleAreaID, sp.vernacularName, sp.year, t.scientificName, t.rawEventID,
         t.trendIndexType, coalesce(t.trendIndexValue, 0.0) AS trendIndexValue,
         t.year IS NULL AS filled
  FROM spine sp LEFT JOIN trend t
    ON t.sampleAreaID IS NOT DISTINCT FROM sp.sampleAreaID
   AND t.vernacularName IS NOT DISTINCT FROM sp.vernacularName AND t.year = sp.year""")

RELATIVE = ("relative", """
  SELECT f.sampleAreaID, f.vernacularName, f.year, f.scientificName, f.trendIndexValue,
         f.trendIndexValue / s.baselineValue * 100.0 AS trendIndexPercentage
  FROM filled f JOIN stats s ON s.sampleAreaID IS NOT DISTINCT FROM f.sampleAreaID
                            AND s.vernacularName IS NOT DISTINCT FROM f.vernacularName""")

SERIES_BASE = TREND_BASE + [STATS, YEARS, SPINE, FILLED, RELATIVE]

# The default chart subject: the series with the most trend rows.
TOP_SERIES = ("top_series", """
  SELECT sampleAreaID, vernacularName FROM stats WHERE vernacularName IS NOT NULL
  ORDER BY N DESC, sampleAreaID ASC NULLS LAST, vernacularName ASC LIMIT 1""")


EVENT_LOAD_SQL = _with([EV], "SELECT * FROM ev")
OCCURRENCE_LOAD_SQL = _with([OC], "SELECT * FROM oc")
MEASUREMENT_LOAD_SQL = ("SELECT lineNumber, measurementID, eventID, measurementType, "
                        "measurementValue, measurementUnit FROM dwc_measurement")

EVENT_LATEST_REVISION_SQL = _with([EV], """
  SELECT eventID, lineNumber, locationID, eventDate, samplingEffort, modified, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY eventID
                                 ORDER BY modified DESC NULLS LAST, lineNumber) AS rn,
           CAST(count(*) OVER (PARTITION BY eventID) AS BIGINT) AS copies
    FROM ev WHERE eventID IS NOT NULL) WHERE rn = 1""")

OCCURRENCE_LATEST_REVISION_SQL = _with([OC], """
  SELECT occurrenceID, lineNumber, eventID, recordedBy, individualCount, scientificName,
         vernacularName, modified, revisions FROM (
    SELECT *, row_number() OVER (PARTITION BY occurrenceID
                                 ORDER BY modified DESC NULLS LAST, lineNumber) AS rn,
           CAST(count(*) OVER (PARTITION BY occurrenceID) AS BIGINT) AS revisions
    FROM oc WHERE occurrenceID IS NOT NULL) WHERE rn = 1""")

EVENT_KEY_VIOLATIONS_SQL = _with([EV], """
  SELECT eventID, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT (eventID, locationID, eventDate, samplingEffort, sampleSizeValue,
                              sampleSizeUnit, decimalLatitude, decimalLongitude,
                              coordinateUncertaintyInMeters, eventRemarks, modified))
              AS BIGINT) AS distinctRows
  FROM ev GROUP BY eventID HAVING eventID IS NULL OR count(*) > 1""")

VISIT_QUARANTINE_SQL = _with([EV], """
  SELECT lineNumber, eventID,
         CASE WHEN eventID IS NULL THEN 'null eventID' ELSE 'superseded' END AS reason
  FROM (SELECT lineNumber, eventID,
               CASE WHEN eventID IS NOT NULL THEN row_number() OVER (
                 PARTITION BY eventID ORDER BY modified DESC NULLS LAST, lineNumber) END AS rn
        FROM ev)
  WHERE rn IS NULL OR rn > 1""")

EMPTY_VISITS_SQL = _with([EV, OC, VISITS], """
  SELECT eventID, locationID, eventDate FROM visits v
  WHERE NOT EXISTS (SELECT 1 FROM oc WHERE oc.eventID = v.eventID)""")

ORPHAN_OCCURRENCES_SQL = _with([EV, OC], """
  SELECT lineNumber, occurrenceID, eventID FROM oc
  WHERE eventID IS NULL OR NOT EXISTS (SELECT 1 FROM ev WHERE ev.eventID = oc.eventID)""")

NULL_COUNT_RECORDS_SQL = _with([OC, RECS], """
  SELECT occurrenceID, eventID, scientificName, vernacularName FROM recs
  WHERE individualCount IS NULL""")

EVENT_DATE_PARTS_SQL = _with([EV, VISITS], f"""
  SELECT eventID, {_date_part('eventDate', 1)} AS year, {_date_part('eventDate', 2)} AS month,
         {_date_part('eventDate', 3)} AS day FROM visits""")

UNPARSED_EVENT_DATES_SQL = _with([EV, VISITS], f"""
  SELECT * FROM (
    SELECT eventID, eventDate, {_date_part('eventDate', 1)} AS year,
           {_date_part('eventDate', 2)} AS month, {_date_part('eventDate', 3)} AS day
    FROM visits) WHERE year IS NULL OR month IS NULL OR day IS NULL""")

SAMPLING_EFFORT_VALUE_SQL = _with([EV, VISITS], f"""
  SELECT eventID, {_effort('samplingEffort')} AS samplingEffortValue FROM visits""")

UNPARSED_EFFORT_SQL = _with([EV, VISITS], f"""
  SELECT eventID, samplingEffort FROM visits WHERE ({_effort('samplingEffort')}) IS NULL""")

UNKNOWN_SITES_SQL = _with([EV, HABITAT], """
  SELECT locationID, CAST(count(*) AS BIGINT) AS visits FROM ev e
  WHERE NOT EXISTS (SELECT 1 FROM habitat h WHERE h.locationID = e.locationID)
  GROUP BY locationID""")

SITE_COORDINATES_SQL = _with([EV, VISITS], """
  SELECT locationID, decimalLatitude, decimalLongitude, coordinateUncertaintyInMeters,
         CAST(count(*) AS BIGINT) AS visits
  FROM visits GROUP BY ALL""")

COORDINATE_CONFLICTS_SQL = _with([EV, VISITS], """
  SELECT locationID, CAST(count(*) AS BIGINT) AS tuples FROM (
    SELECT DISTINCT locationID, decimalLatitude, decimalLongitude,
           coordinateUncertaintyInMeters FROM visits)
  GROUP BY locationID HAVING count(*) >= 2""")

SHARED_COMMON_NAMES_SQL = _with([OC, RECS], """
  SELECT vernacularName, list_sort(list(DISTINCT scientificName)) AS latinNames
  FROM recs WHERE vernacularName IS NOT NULL AND scientificName IS NOT NULL
  GROUP BY vernacularName HAVING count(DISTINCT scientificName) >= 2""")

MEASUREMENT_SUMMARY_SQL = """
  SELECT measurementType, measurementUnit, CAST(count(*) AS BIGINT) AS "values",
         CAST(count(*) FILTER (WHERE measurementValue IS NULL) AS BIGINT) AS missing,
         CAST(count(DISTINCT eventID) AS BIGINT) AS events
  FROM dwc_measurement GROUP BY measurementType, measurementUnit"""

SURVEY_TABLE_SQL = _with(SURVEY_BASE, f"SELECT {SURVEY_COLUMNS} FROM survey")

EVENT_OBSERVER_COUNT_SQL = _with(
    [EV, OC, VISITS, RECS, OBS],
    "SELECT v.eventID, o.num_observer FROM visits v LEFT JOIN obs o ON o.eventID = v.eventID")

EVENT_DURATION_SQL = _with(SURVEY_BASE, "SELECT eventID, eventDurationValue FROM survey")

EVENT_HABITAT_SQL = _with([EV, VISITS, HABITAT], """
  SELECT v.eventID, v.locationID, h.targetHabitatScope
  FROM visits v LEFT JOIN habitat h ON h.locationID = v.locationID""")

EVENT_SAMPLE_AREA_SQL = _with([EV, VISITS, ALIAS, AREA_V],
                              "SELECT eventID, sampleAreaID, verbatimSiteNames FROM area_v")

SITE_FIRST_SEEN_SQL = _with([EV], """
  SELECT locationID, firstLine, visits,
         CAST(row_number() OVER (ORDER BY firstLine, locationID) AS INTEGER) AS seenOrder
  FROM (SELECT locationID, min(lineNumber) AS firstLine, CAST(count(*) AS BIGINT) AS visits
        FROM ev WHERE locationID IS NOT NULL GROUP BY locationID)""")

HABITAT_BY_FIRST_SEEN_SQL = _with([EV], """
  SELECT s.site AS locationID, CAST(n.position AS INTEGER) AS position, l.targetHabitatScope
  FROM (SELECT DISTINCT upper(locationID) AS site FROM ev WHERE locationID IS NOT NULL) s
  LEFT JOIN (SELECT upper(locationID) AS site,
                    row_number() OVER (ORDER BY min(lineNumber), upper(locationID)) AS position
             FROM ev WHERE upper(locationID) IN (SELECT upper(trim(locationID)) FROM site_habitat)
             GROUP BY upper(locationID)) n ON n.site = s.site
  LEFT JOIN habitat_label l ON l.position = n.position""")

RECORD_QUARANTINE_SQL = _with([EV, OC, VISITS, RECS], """
  SELECT lineNumber, d.occurrenceID, d.eventID, d.individualCount, reason FROM (
    SELECT o.lineNumber,
           CASE WHEN o.occurrenceID IS NULL THEN 'null occurrenceID'
                WHEN r.lineNumber IS NULL THEN 'superseded'
                WHEN v.eventID IS NULL THEN 'no visit' END AS reason
    FROM oc o LEFT JOIN recs r ON r.lineNumber = o.lineNumber
    LEFT JOIN visits v ON v.eventID = o.eventID) JOIN dwc_occurrence d USING (lineNumber)
  WHERE reason IS NOT NULL""")

RECORD_REVISION_LOG_SQL = """
  WITH versions AS (
    SELECT *, row_number() OVER w AS version, lead(lineNumber) OVER w IS NULL AS isCurrent,
           lag(modified) OVER w AS previousModified, lag(individualCount) OVER w AS previousCount,
           concat_ws(',', CASE WHEN eventID IS DISTINCT FROM lag(eventID) OVER w THEN 'eventID' END,
             CASE WHEN recordedBy IS DISTINCT FROM lag(recordedBy) OVER w THEN 'recordedBy' END,
             CASE WHEN individualCount IS DISTINCT FROM lag(individualCount) OVER w THEN 'individualCount' END,
             CASE WHEN scientificName IS DISTINCT FROM lag(scientificName) OVER w THEN 'scientificName' END,
             CASE WHEN vernacularName IS DISTINCT FROM lag(vernacularName) OVER w THEN 'vernacularName' END,
             CASE WHEN occurrenceRemarks IS DISTINCT FROM lag(occurrenceRemarks) OVER w
                  THEN 'occurrenceRemarks' END) AS names
    FROM dwc_occurrence WHERE occurrenceID IS NOT NULL
    WINDOW w AS (PARTITION BY occurrenceID ORDER BY modified NULLS FIRST, lineNumber DESC))
  SELECT occurrenceID, CAST(version AS INTEGER) AS version, lineNumber, eventID, modified, previousModified,
         individualCount, previousCount, individualCount - previousCount AS countChange,
         CASE WHEN version = 1 THEN NULL WHEN names = '' THEN [] ELSE string_split(names, ',') END AS changed,
         isCurrent
  FROM versions"""

TAXON_NAME_CROSSWALK_SQL = r"""
  WITH names AS (
    SELECT 'scientificName' AS kind, scientificName AS name FROM dwc_occurrence
    UNION ALL SELECT 'vernacularName', vernacularName FROM dwc_occurrence),
  counted AS (
    SELECT kind, name, count(*) AS n,
           trim(regexp_replace(name, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
                               ' ', 'g')) AS spelling
    FROM names WHERE name IS NOT NULL GROUP BY kind, name),
  totals AS (SELECT kind, spelling, sum(n) AS total FROM counted GROUP BY kind, spelling),
  accepted AS (
    SELECT DISTINCT ON (kind, lower(spelling)) kind, lower(spelling) AS folded, spelling
    FROM totals ORDER BY kind, lower(spelling), total DESC, spelling)
  SELECT c.kind, c.name, c.n AS "rows", nullif(a.spelling, '') AS acceptedName
  FROM counted c JOIN accepted a ON a.kind = c.kind AND a.folded = lower(c.spelling)"""

AREA_YEAR_COVERAGE_SQL = _with([EV, VISITS, ALIAS, AREA_V], """
  SELECT sampleAreaID,
         CAST(count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS n_year
  FROM area_v GROUP BY sampleAreaID""")

NAMES = ("names", """
  SELECT eventID,
         CASE WHEN string_split(recordedBy, '、')[-1] = ''
              THEN list_slice(string_split(recordedBy, '、'), 1,
                              len(string_split(recordedBy, '、')) - 1)
              ELSE string_split(recordedBy, '、') END AS observerNames
  FROM (SELECT eventID, recordedBy,
               row_number() OVER (PARTITION BY eventID ORDER BY lineNumber) AS rn
        FROM recs WHERE eventID IS NOT NULL) WHERE rn = 1""")

OBSERVER_EFFORT_SQL = _with(SURVEY_BASE + [NAMES], """
  SELECT e.sampleAreaID, e.year, e.visits, e.effortVisits, e.observerMinutes,
         e.visitMinutes, coalesce(o.observers, 0) AS observers
  FROM (SELECT sampleAreaID, year, CAST(count(*) AS BIGINT) AS visits,
               CAST(count(samplingEffortValue) AS BIGINT) AS effortVisits,
               sum(samplingEffortValue) AS observerMinutes,
               sum(eventDurationValue) AS visitMinutes
        FROM survey WHERE year IS NOT NULL GROUP BY sampleAreaID, year) e
  LEFT JOIN (SELECT sampleAreaID, year, CAST(count(DISTINCT name) AS BIGINT) AS observers
             FROM (SELECT s.sampleAreaID, s.year, unnest(n.observerNames) AS name
                   FROM survey s JOIN names n ON n.eventID = s.eventID
                   WHERE s.year IS NOT NULL)
             GROUP BY sampleAreaID, year) o
    ON o.sampleAreaID IS NOT DISTINCT FROM e.sampleAreaID AND o.year = e.year""")

MEAS = ("meas", f"""
  SELECT lineNumber, {_clean('eventID')} AS eventID, {_clean('measurementType')} AS t,
         {_clean('measurementUnit')} AS u, {_clean('measurementValue')} AS v
  FROM dwc_measurement""")

VISIT_CONDITIONS_SQL = _with([EV, VISITS, MEAS], """
  SELECT v.eventID, c.tideHeightCm, c.waterLevelCm, c.windSpeedBeaufort, c.airTemperatureC,
         c.weather, coalesce(c.readings, 0) AS readings
  FROM visits v LEFT JOIN (
    SELECT eventID,
         arg_min(TRY_CAST(v AS DOUBLE), lineNumber) FILTER (WHERE t = 'tide height' AND (u IS NULL OR u = 'cm') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS tideHeightCm,
         arg_min(TRY_CAST(v AS DOUBLE), lineNumber) FILTER (WHERE t = 'water level' AND (u IS NULL OR u = 'cm') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS waterLevelCm,
         arg_min(TRY_CAST(v AS DOUBLE), lineNumber) FILTER (WHERE t = 'wind speed' AND (u IS NULL OR u = 'Beaufort') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS windSpeedBeaufort,
         arg_min(TRY_CAST(v AS DOUBLE), lineNumber) FILTER (WHERE t = 'air temperature' AND (u IS NULL OR u = '°C') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS airTemperatureC,
         arg_min(lower(v), lineNumber) FILTER (WHERE t = 'weather' AND v IS NOT NULL) AS weather,
         CAST(count(*) AS BIGINT) AS readings
    FROM meas WHERE eventID IS NOT NULL GROUP BY eventID) c ON c.eventID = v.eventID""")

VISIT_PLAN_SHORTFALL_SQL = _with([EV, VISITS, ALIAS, AREA_V], """
  SELECT sampleAreaID, year, CAST(count(DISTINCT eventID) AS BIGINT) AS visits,
         CAST(24 - count(DISTINCT eventID) AS BIGINT) AS shortfall
  FROM area_v WHERE year IS NOT NULL GROUP BY sampleAreaID, year""")

TREND_TABLE_SQL = _with(TREND_BASE, f"SELECT {TREND_COLUMNS} FROM trend")

TREND_INDEX_SQL = _with(TREND_BASE, """
  SELECT year, sampleAreaID, scientificName, vernacularName, yearSurveyCount, trendIndexValue
  FROM groups""")

_BEFORE = f" WHERE modified IS NULL OR modified < TIMESTAMPTZ '{DEFAULT_PUBLISHED}'"

PUBLICATION_CHANGES_SQL = _with([
    ("new_index", TREND_INDEX_SQL),
    ("old_index", _with([(EV[0], EV[1] + _BEFORE), (OC[0], OC[1] + _BEFORE), *TREND_BASE[2:]], "SELECT * FROM groups"))], """
  SELECT coalesce(n.year, o.year) AS year, coalesce(n.sampleAreaID, o.sampleAreaID) AS sampleAreaID,
         coalesce(n.scientificName, o.scientificName) AS scientificName,
         coalesce(n.vernacularName, o.vernacularName) AS vernacularName,
         CASE WHEN o.yearSurveyCount IS NULL THEN 'added'
              WHEN n.yearSurveyCount IS NULL THEN 'removed' ELSE 'changed' END AS change,
         o.trendIndexValue AS oldIndex, n.trendIndexValue AS newIndex,
         o.yearSurveyCount AS oldVisits, n.yearSurveyCount AS newVisits
  FROM old_index o FULL JOIN new_index n
    ON n.year IS NOT DISTINCT FROM o.year AND n.sampleAreaID IS NOT DISTINCT FROM o.sampleAreaID
   AND n.scientificName IS NOT DISTINCT FROM o.scientificName
   AND n.vernacularName IS NOT DISTINCT FROM o.vernacularName
  WHERE o.trendIndexValue IS DISTINCT FROM n.trendIndexValue
     OR o.yearSurveyCount IS DISTINCT FROM n.yearSurveyCount""")

EVENT_LINEAGE_SQL = _with(TREND_BASE, """
  SELECT year, sampleAreaID, scientificName, vernacularName, rawEventID FROM groups""")

MONTH_COVERAGE_SQL = _with(TREND_BASE, """
  SELECT year, sampleAreaID, scientificName, vernacularName, numOfMonth FROM groups""")

AREA_YEAR_ROSTER_SQL = _with(TREND_BASE, f"""
  SELECT DISTINCT year, sampleAreaID, sampleAreaID AS verbatimSiteNames,
         {_q(DEFAULT_PROJECT_NAME)} AS projectName FROM groups""")

AREA_YEAR_SITE_LABEL_SQL = _with(TREND_BASE,
                                 "SELECT year, sampleAreaID, verbatimSiteNames FROM labels")

TAXON_YEAR_COVERAGE_SQL = _with(TREND_BASE, """
  SELECT vernacularName, sampleAreaID,
         CAST(count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS n_year
  FROM trend GROUP BY vernacularName, sampleAreaID""")

ELIGIBLE_SERIES_SQL = _with(TREND_BASE + [STATS], f"""
  SELECT {_key('sampleAreaID', 'vernacularName')} AS timeID, sampleAreaID, vernacularName, N
  FROM stats WHERE N >= 3""")

INELIGIBLE_SERIES_SQL = _with(TREND_BASE + [STATS], """
  SELECT sampleAreaID, vernacularName, N FROM stats WHERE N < 3""")

YEAR_BOUNDS_SQL = _with(TREND_BASE, """
  SELECT CAST(min(year) AS INTEGER) AS firstYear, CAST(max(year) AS INTEGER) AS lastYear
  FROM trend""")

AREA_LIST_SQL = _with(TREND_BASE, """
  SELECT sampleAreaID, CAST(min(year) AS INTEGER) AS firstYear FROM trend
  GROUP BY sampleAreaID""")

SERIES_PEAK_SQL = _with(TREND_BASE, """
  SELECT sampleAreaID, vernacularName, max(trendIndexValue) AS peakIndex FROM trend
  GROUP BY sampleAreaID, vernacularName""")

AREA_RICHNESS_SQL = _with(TREND_BASE, """
  SELECT sampleAreaID, year, CAST(count(DISTINCT vernacularName) AS BIGINT) AS taxa
  FROM trend GROUP BY sampleAreaID, year""")

SERIES_YEAR_SPINE_SQL = _with(SERIES_BASE, """
  SELECT sampleAreaID, vernacularName, year, occID, trendEventID FROM spine""")

SERIES_GAP_FILL_SQL = _with(SERIES_BASE, """
  SELECT sampleAreaID, vernacularName, year, scientificName, rawEventID, trendIndexType,
         trendIndexValue, filled FROM filled""")

SERIES_BASELINE_SQL = _with(SERIES_BASE, """
  SELECT sampleAreaID, vernacularName, CAST(baselineYear AS INTEGER) AS baselineYear,
         baselineValue FROM stats WHERE N >= 3""")

RELATIVE_INDEX_SQL = _with(SERIES_BASE, """
  SELECT sampleAreaID, vernacularName, year, scientificName, trendIndexValue,
         trendIndexPercentage FROM relative""")

GAP_YEARS_SQL = _with(SERIES_BASE, """
  SELECT sampleAreaID, vernacularName, year FROM filled WHERE filled""")

RISING_FALLING_AREAS_SQL = _with(SERIES_BASE, """
  SELECT vernacularName,
         CAST(count(*) FILTER (WHERE above * 2 > n) AS BIGINT) AS rising,
         CAST(count(*) FILTER (WHERE below * 2 > n) AS BIGINT) AS falling
  FROM (SELECT sampleAreaID, vernacularName, count(*) AS n,
               count(*) FILTER (WHERE trendIndexPercentage > 100) AS above,
               count(*) FILTER (WHERE trendIndexPercentage < 100) AS below
        FROM relative WHERE trendIndexPercentage IS NOT NULL
        GROUP BY sampleAreaID, vernacularName)
  GROUP BY vernacularName""")

TREND_PANEL_SQL = _with(PANEL_BASE, f"SELECT {PANEL_COLUMNS} FROM panel")

PLACEHOLDER_SERIES_SQL = _with(PANEL_BASE, """
  SELECT sampleAreaID, vernacularName, year, occID, trendIndexValue, trendIndexPercentage
  FROM panel WHERE trendEventID IS NULL""")

ABOVE_BASELINE_SQL = _with(PANEL_BASE, f"""
  SELECT {PANEL_COLUMNS} FROM panel
  WHERE trendIndexPercentage IS NOT NULL AND trendIndexPercentage > 100""")

PANEL_PEAK_SQL = _with(PANEL_BASE, """
  SELECT vernacularName, max(trendIndexPercentage) AS peakPercentage FROM panel
  GROUP BY vernacularName""")

SERIES_TREND_SQL = _with(PANEL_BASE + [TOP_SERIES], f"""
  SELECT {PANEL_COLUMNS} FROM panel p
  WHERE EXISTS (SELECT 1 FROM top_series t JOIN stats s
                  ON s.sampleAreaID IS NOT DISTINCT FROM t.sampleAreaID
                 AND s.vernacularName = t.vernacularName
                WHERE s.N >= 3 AND t.sampleAreaID = p.sampleAreaID
                  AND t.vernacularName = p.vernacularName)""")

TAXON_PANEL_SLICE_SQL = _with(PANEL_BASE + [TOP_SERIES], f"""
  SELECT {PANEL_COLUMNS} FROM panel p
  WHERE p.vernacularName = (SELECT vernacularName FROM top_series)""")

TIMES_EXPORT_SQL = _with(TREND_BASE, """
  SELECT projectName, trendEventID, sampleAreaID, verbatimSiteNames, year, trendTaxonRank,
         targetTaxonomicScope, excludedTaxonomicScope, scientificName, trendIndexValue,
         trendIndexType FROM trend
  ORDER BY year NULLS LAST, sampleAreaID NULLS LAST, scientificName NULLS LAST""")

SITE_EXPORT_SQL = _with([EV, VISITS, ALIAS, AREA_V], """
  SELECT s.sampleAreaID, s.verbatimSiteNames, p.decimalLatitude, p.decimalLongitude,
         p.coordinateUncertaintyInMeters, s.sampleSizeValue AS geospatialScopeAreaValue,
         s.sampleSizeUnit AS geospatialScopeAreaUnit,
         s.sampleSizeValue AS totalAreaSampledValue, s.sampleSizeUnit AS totalAreaSampledUnit
  FROM area_v s LEFT JOIN (
    SELECT DISTINCT locationID, decimalLatitude, decimalLongitude,
           coordinateUncertaintyInMeters FROM visits) p
    ON p.locationID = s.verbatimSiteNames""")

BRIDGE_EXPORT_SQL = _with([EV, OC, VISITS, RECS, ALIAS, AREA_V], f"""
  SELECT {_key('s.year', 's.sampleAreaID')} AS trendEventID, r.occurrenceID, s.eventID
  FROM area_v s LEFT JOIN recs r ON r.eventID = s.eventID""")

CENSUS_PUBLICATION_SQL = _with(TREND_BASE + [HABITAT, OBS, SURVEY], """
  SELECT 'survey' AS output, CAST(count(*) AS BIGINT) AS rows FROM survey
  UNION ALL SELECT 'trend', CAST(count(*) AS BIGINT) FROM trend
  UNION ALL SELECT 'times', CAST(count(*) AS BIGINT) FROM trend
  UNION ALL SELECT 'site', CAST(count(*) AS BIGINT) FROM area_v s LEFT JOIN (
    SELECT DISTINCT locationID, decimalLatitude, decimalLongitude,
           coordinateUncertaintyInMeters FROM visits) p ON p.locationID = s.verbatimSiteNames
  UNION ALL SELECT 'bridge', CAST(count(*) AS BIGINT)
    FROM area_v s LEFT JOIN recs r ON r.eventID = s.eventID
  UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM ev
    WHERE lineNumber NOT IN (SELECT lineNumber FROM visits)""")

PANEL_EXPORT_SQL = TREND_PANEL_SQL
TREND_STREAM_REFRESH_SQL = _with(TREND_BASE, f"SELECT {TREND_COLUMNS} FROM trend")
SURVEY_STREAM_INGEST_SQL = SURVEY_TABLE_SQL

# Series values: the index summed over Latin names; null where any of them is null or negative.
VALUES = ("series_values", """
  SELECT sampleAreaID, vernacularName, year,
         CASE WHEN count(trendIndexValue) = count(*) AND min(trendIndexValue) >= 0
              THEN sum(trendIndexValue) END AS value
  FROM trend WHERE vernacularName IS NOT NULL AND year IS NOT NULL
  GROUP BY sampleAreaID, vernacularName, year""")

MULTISPECIES_INDICATOR_SQL = _with(TREND_BASE + [STATS, VALUES, ("steps", """
  SELECT vernacularName, CAST(unnest(generate_series(before + 1, year)) AS INTEGER) AS year,
         ln(value / earlier) / (year - before) AS step
  FROM (SELECT v.vernacularName, v.year, v.value,
               lag(v.year) OVER w AS before, lag(v.value) OVER w AS earlier
        FROM series_values v JOIN stats s ON s.sampleAreaID IS NOT DISTINCT FROM v.sampleAreaID
             AND s.vernacularName = v.vernacularName
        WHERE s.N >= 3 AND v.value > 0
        WINDOW w AS (PARTITION BY v.sampleAreaID, v.vernacularName ORDER BY v.year))
  WHERE before IS NOT NULL"""), ("changes", """
  SELECT year, avg(step) AS change, count(*) AS taxa, sum(series) AS series
  FROM (SELECT vernacularName, year, avg(step) AS step, count(*) AS series FROM steps GROUP BY ALL)
  GROUP BY year"""), ("chain", """
  SELECT CAST(unnest(generate_series(min(year) - 1, max(year))) AS INTEGER) AS year, min(year) AS first
  FROM changes HAVING count(*) > 0""")], """
  SELECT k.year,
         CASE WHEN count(*) FILTER (WHERE c.year IS NULL AND k.year >= k.first) OVER w = 0
              THEN 100 * exp(coalesce(sum(c.change) OVER w, 0)) END AS indicator,
         CAST(coalesce(c.taxa, 0) AS BIGINT) AS taxa, CAST(coalesce(c.series, 0) AS BIGINT) AS series
  FROM chain k LEFT JOIN changes c ON c.year = k.year WINDOW w AS (ORDER BY k.year)""")

TAXON_GROWTH_RATE_SQL = _with(TREND_BASE + [VALUES, ("centred", """
  SELECT vernacularName, sampleAreaID, year - avg(year) OVER w AS x, ln(value) - avg(ln(value)) OVER w AS y
  FROM series_values WHERE value > 0 WINDOW w AS (PARTITION BY vernacularName, sampleAreaID)"""), ("fits", """
  SELECT vernacularName, CAST(count(DISTINCT coalesce('=' || sampleAreaID, '')) AS BIGINT) AS areas,
         CAST(count(*) AS BIGINT) AS n, sum(x * x) AS xx, sum(x * y) / nullif(sum(x * x), 0) AS slope
  FROM centred GROUP BY vernacularName"""), ("errors", """
  SELECT f.vernacularName, f.areas, f.n, f.slope,
         CASE WHEN f.n - f.areas - 1 >= 1
              THEN 1.96 * sqrt(sum((c.y - f.slope * c.x) ** 2) / (f.n - f.areas - 1) / nullif(f.xx, 0)) END AS error
  FROM fits f JOIN centred c ON c.vernacularName = f.vernacularName
  GROUP BY f.vernacularName, f.areas, f.n, f.slope, f.xx""")], """
  SELECT vernacularName, areas, n AS "values", exp(slope) AS growthFactor,
         exp(slope - error) AS lower, exp(slope + error) AS upper FROM errors""")

SITE_HISTORY_FROM_VISITS_SQL = _with([EV, VISITS, ALIAS, AREA_V, RULES, AREA_YEARS, LABELS, ("visited", """
  SELECT sampleAreaID, year, list_sort(list(DISTINCT verbatimSiteNames)) AS sites, count(*) AS visits
  FROM area_v WHERE sampleAreaID IS NOT NULL AND year IS NOT NULL GROUP BY sampleAreaID, year"""), ("compared", """
  SELECT v.*, list_sort(list_distinct(string_split(l.verbatimSiteNames, ';'))) <> v.sites AS differs,
         (SELECT count(*) FROM rules r WHERE r.sampleAreaID = v.sampleAreaID AND r.fromYear <= v.year
                                         AND coalesce(r.toYear, v.year) >= v.year) AS rules,
         row_number() OVER (PARTITION BY v.sampleAreaID ORDER BY v.year)
           - row_number() OVER (PARTITION BY v.sampleAreaID, v.sites ORDER BY v.year) AS run
  FROM visited v JOIN labels l ON l.sampleAreaID = v.sampleAreaID AND l.year = v.year""")], """
  SELECT sampleAreaID, min(year) AS fromYear, max(year) AS toYear, array_to_string(sites, ';') AS verbatimSiteNames,
         CAST(sum(visits) AS BIGINT) AS visits,
         coalesce(list(year ORDER BY year) FILTER (WHERE differs), []) AS differingYears,
         coalesce(list(year ORDER BY year) FILTER (WHERE rules > 1), []) AS overlappingYears
  FROM compared GROUP BY sampleAreaID, sites, run""")

SITES_POOLED_BY_POSITION_SQL = _with([EV, VISITS, ALIAS, ("sites", """
  SELECT v.locationID, count(*) AS visits, coalesce(max(a.sampleAreaID), v.locationID) AS sampleAreaID
  FROM visits v LEFT JOIN alias a ON a.locationID = v.locationID
  WHERE v.locationID IS NOT NULL GROUP BY v.locationID"""), ("places", """
  SELECT DISTINCT locationID, radians(decimalLatitude) AS up, radians(decimalLongitude) AS around FROM visits
  WHERE locationID IS NOT NULL AND abs(decimalLatitude) <= 90 AND abs(decimalLongitude) <= 180"""), ("links", """
  SELECT DISTINCT p.locationID AS site, q.locationID AS other FROM places p JOIN places q
    ON 2 * 6371000 * asin(least(1, sqrt(sin((p.up - q.up) / 2) ** 2
                                        + cos(p.up) * cos(q.up) * sin((p.around - q.around) / 2) ** 2))) <= 500"""), ("reach", """
  SELECT locationID AS site, locationID AS other FROM sites
  UNION SELECT r.site, l.other FROM reach r JOIN links l ON l.site = r.other""")], """
  SELECT s.locationID, s.visits, s.sampleAreaID,
         first(o.locationID ORDER BY o.visits DESC, o.locationID) AS pooledSite, count(*) AS groupSites
  FROM sites s JOIN reach r ON r.site = s.locationID JOIN sites o ON o.locationID = r.other
  GROUP BY s.locationID, s.visits, s.sampleAreaID""").replace("WITH", "WITH RECURSIVE", 1)

RAREFIED_RICHNESS_SQL = _with([EV, OC, VISITS, RECS, ALIAS, AREA_V, ("effort", """
  SELECT sampleAreaID, year, count(*) AS visits FROM area_v GROUP BY sampleAreaID, year"""), ("recorded", """
  SELECT s.sampleAreaID, s.year, r.vernacularName, count(DISTINCT s.eventID) AS n
  FROM area_v s JOIN recs r ON r.eventID = s.eventID WHERE r.vernacularName IS NOT NULL GROUP BY ALL"""), ("chances", """
  SELECT e.sampleAreaID, e.year, e.visits, r.vernacularName,
         CASE WHEN r.n IS NULL THEN 0 WHEN e.visits - r.n < 24 THEN 1
              ELSE 1 - list_product(list_transform(range(24), lambda i: (e.visits - r.n - i) / (e.visits - i))) END AS chance
  FROM effort e LEFT JOIN recorded r ON r.sampleAreaID IS NOT DISTINCT FROM e.sampleAreaID
                                    AND r.year IS NOT DISTINCT FROM e.year""")], """
  SELECT sampleAreaID, year, visits, count(vernacularName) AS taxa,
         CASE WHEN visits >= 24 THEN CAST(sum(chance) AS DOUBLE) END AS expectedTaxa
  FROM chances GROUP BY sampleAreaID, year, visits""")

SEASONAL_CALENDAR_SQL = _with([EV, OC, VISITS, RECS, ALIAS, AREA_V, ("months", """
  SELECT CAST(m AS INTEGER) AS month, (SELECT count(*) FROM area_v v WHERE v.month = m) AS visits
  FROM range(1, 13) t(m)"""), ("seen", """
  SELECT r.vernacularName, s.month, count(DISTINCT s.eventID) AS recorded, coalesce(sum(r.individualCount), 0) AS total
  FROM area_v s JOIN recs r ON r.eventID = s.eventID
  WHERE r.vernacularName IS NOT NULL AND s.month BETWEEN 1 AND 12 GROUP BY r.vernacularName, s.month""")], """
  SELECT n.vernacularName, m.month, m.visits, coalesce(s.recorded, 0) AS recorded,
         coalesce(s.recorded, 0) / nullif(m.visits, 0) AS frequency,
         CAST(coalesce(s.total, 0) AS DOUBLE) / nullif(m.visits, 0) AS meanCount
  FROM (SELECT DISTINCT vernacularName FROM seen) n CROSS JOIN months m
       LEFT JOIN seen s ON s.vernacularName = n.vernacularName AND s.month = m.month""")

OBSERVER_NAME_VARIANTS_SQL = _with([EV, OC, VISITS, RECS, ("named", """
  SELECT DISTINCT eventID, name, lower(regexp_replace(name, '[\\s\\p{Z}]+', '', 'g')) AS person
  FROM (SELECT r.eventID, unnest(regexp_split_to_array(r.recordedBy, '[、,，;；]')) AS name
        FROM recs r JOIN visits v ON v.eventID = r.eventID)"""), ("persons", """
  SELECT person, count(DISTINCT eventID) AS seen FROM named WHERE person <> '' GROUP BY person"""), ("misspelt", """
  SELECT p.person, q.person AS other, q.seen FROM persons p JOIN persons q
    ON least(length(p.person), length(q.person)) >= 3 AND p.seen * 10 <= q.seen AND levenshtein(p.person, q.person) = 1
  WHERE NOT EXISTS (SELECT 1 FROM named a JOIN named b ON a.eventID = b.eventID
                    WHERE a.person = p.person AND b.person = q.person)"""), ("chosen", """
  SELECT person, first(other ORDER BY seen DESC, other) AS other FROM misspelt
  WHERE other NOT IN (SELECT person FROM misspelt) GROUP BY person"""), ("spelled", """
  SELECT person, name, count(*) AS visits FROM named WHERE person <> '' GROUP BY person, name"""), ("usual", """
  SELECT person, first(name ORDER BY visits DESC, name) AS name FROM spelled GROUP BY person""")], """
  SELECT s.name, s.visits, u.name AS acceptedName,
         CASE WHEN c.other IS NOT NULL THEN 'character' WHEN s.name <> u.name THEN 'spacing' ELSE 'none' END AS difference
  FROM spelled s LEFT JOIN chosen c ON c.person = s.person JOIN usual u ON u.person = coalesce(c.other, s.person)""")
