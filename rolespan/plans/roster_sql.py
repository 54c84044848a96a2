"""Reference SQL (DuckDB dialect) stating what the roster jobs return.

The tables are views named after the sources (office_register, office_spans,
life_records, canton_domain). The tests run these statements in DuckDB and
compare them with the Spark jobs at the default as-of date. They are written
independently of the Spark plans: window functions and plain joins where the
Spark side uses mergeable aggregates.
"""

from __future__ import annotations

from rolespan.settings import DEFAULT_AS_OF

AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
AS_OF_YEAR = DEFAULT_AS_OF.year


def dmy_sql(text: str) -> str:
    """A day.month.year text as a date; null for null or invalid text."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN "
        f"try_cast(split_part({text}, '.', 3) || '-' || lpad(split_part({text}, '.', 2), 2, '0') || '-' "
        f"|| lpad(split_part({text}, '.', 1), 2, '0') AS DATE) END)"
    )


def int_sql(text: str) -> str:
    """A plain decimal integer text as BIGINT; null otherwise."""
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def reorder_sql(name: str) -> str:
    return f"array_to_string(list_reverse(string_split({name}, ', ')), ' ')"


LATEST_REGISTER_CTE = """
reg_distinct AS (SELECT DISTINCT * FROM office_register),
reg_ranked AS (
  SELECT *, max(recorded_at) OVER (PARTITION BY name) AS latest_at FROM reg_distinct
),
reg_top AS (SELECT * FROM reg_ranked WHERE recorded_at = latest_at),
latest AS (
  SELECT name,
    CASE WHEN count(*) = 1 THEN min(party) END AS party,
    CASE WHEN count(*) = 1 THEN min(canton) END AS canton,
    CASE WHEN count(*) = 1 THEN min(elected) END AS elected,
    CASE WHEN count(*) = 1 THEN min(retired) END AS retired,
    CASE WHEN count(*) = 1 THEN min(sex) END AS sex,
    CASE WHEN count(*) = 1 THEN min(first_day) END AS first_day,
    max(recorded_at) AS recorded_at,
    count(*) > 1 AS conflict
  FROM reg_top GROUP BY name
)"""

NAME_SIDES_CTE = f"""{LATEST_REGISTER_CTE},
lside AS (
  SELECT {reorder_sql('name')} AS key, conflict, party, canton, sex, elected, retired, first_day
  FROM latest
),
lcount AS (SELECT key, sum(CASE WHEN conflict THEN 2 ELSE 1 END)::BIGINT AS n FROM lside GROUP BY key),
rcount AS (SELECT name AS key, count(*) AS n FROM office_spans GROUP BY name)"""

INTEGRATED_CTE = f"""{NAME_SIDES_CTE},
named AS (
  SELECT l.key AS name, l.party, l.canton, l.sex, l.elected, l.retired, l.first_day,
         s.number, s.years, s.life
  FROM lside l
  JOIN lcount lc ON lc.key = l.key AND lc.n = 1
  JOIN rcount rc ON rc.key = l.key AND rc.n = 1
  JOIN office_spans s ON s.name = l.key
),
ncount AS (SELECT number, count(*) AS n FROM named GROUP BY number),
reccount AS (SELECT number, count(*) AS n FROM life_records GROUP BY number),
integrated AS (
  SELECT nm.number, nm.name, nm.party, nm.canton, nm.sex,
         nm.elected AS elected_text, nm.retired AS retired_text, nm.first_day AS first_day_text,
         nm.years, nm.life, lr.born AS born_text, lr.died AS died_text
  FROM named nm
  JOIN ncount nc ON nc.number = nm.number AND nc.n = 1
  JOIN reccount rc2 ON rc2.number = nm.number AND rc2.n = 1
  JOIN life_records lr ON lr.number = nm.number
)"""

ROSTER_CTE = f"""WITH {INTEGRATED_CTE},
parsed AS (
  SELECT *,
    {dmy_sql('elected_text')} AS elected,
    {dmy_sql('retired_text')} AS ended,
    {dmy_sql('first_day_text')} AS started,
    {dmy_sql('born_text')} AS born,
    {dmy_sql('died_text')} AS died,
    string_split(years, '–') AS yp,
    string_split(life, '–') AS lp
  FROM integrated
),
spanned AS (
  SELECT *,
    {int_sql('yp[1]')} AS first_year,
    CASE WHEN yp[-1] = '' THEN {AS_OF_YEAR} ELSE {int_sql('yp[-1]')} END AS last_year,
    {int_sql('lp[1]')} AS birth_year,
    CASE WHEN lp[-1] = '' THEN {AS_OF_YEAR} ELSE {int_sql('lp[-1]')} END AS last_life_year
  FROM parsed
),
roster AS (
  SELECT number AS entity_id, name, party, canton AS region, sex, elected, started, ended,
    coalesce(ended, {AS_OF}) AS closed, born, died, first_year, last_year,
    CASE WHEN last_year < first_year THEN []::BIGINT[] ELSE range(first_year, last_year + 1) END
      AS active_years,
    last_life_year
  FROM spanned
  WHERE (retired_text IS NULL OR ended IS NOT NULL)
    AND (first_day_text IS NULL OR started IS NOT NULL)
    AND (died_text IS NULL OR died IS NOT NULL)
    AND elected IS NOT NULL AND born IS NOT NULL
    AND first_year IS NOT NULL AND last_year IS NOT NULL
    AND birth_year IS NOT NULL AND last_life_year IS NOT NULL
    AND greatest(first_year, last_year, birth_year, last_life_year) <= {AS_OF_YEAR}
    AND born <= elected AND elected <= coalesce(ended, {AS_OF})
),
panel AS (
  SELECT entity_id, party, y AS year, date_diff('day', born, make_date(y::INTEGER, 1, 1)) AS age_days
  FROM roster, unnest(active_years) AS t(y)
)
"""

PREPARE_ROSTER_SQL = ROSTER_CTE + "SELECT * FROM roster"

TENURE_DAYS_SQL = ROSTER_CTE + """
SELECT entity_id, name, started, closed, date_diff('day', started, closed) AS days_in_office
FROM roster ORDER BY days_in_office DESC, entity_id"""

TENURE_SINCE_ELECTION_SQL = ROSTER_CTE + """
SELECT entity_id, date_diff('day', elected, closed) AS days_since_election FROM roster"""


def _frequency_sql(col: str, alias: str) -> str:
    return ROSTER_CTE + f"""
SELECT {col} AS {alias}, count(*) AS count FROM roster GROUP BY 1
ORDER BY count DESC, {alias} ASC NULLS LAST"""


COUNT_BY_PARTY_SQL = _frequency_sql("party", "party")
COUNT_BY_SEX_SQL = _frequency_sql("sex", "sex")
COUNT_BY_REGION_SQL = _frequency_sql("region", "region")
COUNT_BY_ELECTION_MONTH_SQL = _frequency_sql("month(elected)::INTEGER", "month")
COUNT_BY_BIRTH_MONTH_SQL = _frequency_sql("month(born)::INTEGER", "month")

UNREPRESENTED_REGIONS_SQL = ROSTER_CTE + """
SELECT code, canton FROM canton_domain d
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.region = d.canton)"""

DISTINCT_REGION_COUNT_SQL = ROSTER_CTE + """
SELECT count(*) AS regions FROM (SELECT DISTINCT region FROM roster)"""

COUNT_BY_ELECTION_DAY_SQL = ROSTER_CTE + """
SELECT elected, count(*) AS count FROM roster GROUP BY elected ORDER BY count DESC, elected"""

ELECTION_DAYS_PER_YEAR_SQL = ROSTER_CTE + """
SELECT year(elected)::BIGINT AS year, count(DISTINCT elected) AS election_days
FROM roster GROUP BY 1 ORDER BY election_days DESC, year"""

PEOPLE_ELECTED_PER_YEAR_SQL = ROSTER_CTE + """
SELECT year(elected)::BIGINT AS year, count(*) AS count FROM roster GROUP BY 1 ORDER BY count DESC, year"""

ACTIVE_PER_YEAR_SQL = ROSTER_CTE + """
SELECT year, count(*) AS count FROM panel GROUP BY year ORDER BY count DESC, year"""

ACTIVE_PER_YEAR_BY_PARTY_SQL = ROSTER_CTE + """
SELECT year, party, count(*) AS count FROM panel GROUP BY year, party"""

AGE_PANEL_SQL = ROSTER_CTE + f"""
SELECT entity_id, year, make_date(year::INTEGER, 1, 1) AS year_date, age_days / 365.0 AS age
FROM panel"""

AGE_PROFILE_BY_YEAR_SQL = ROSTER_CTE + f"""
SELECT year, make_date(year::INTEGER, 1, 1) AS year_date,
  sum(age_days) / (count(age_days) * 365.0) AS mean_age,
  max(age_days) / 365.0 AS max_age,
  min(age_days) / 365.0 AS min_age
FROM panel GROUP BY year"""

AGE_AT_ELECTION_BY_YEAR_SQL = ROSTER_CTE + f"""
SELECT year(elected)::BIGINT AS year, count(*) AS people,
  sum(date_diff('day', born, elected)) / (count(date_diff('day', born, elected)) * 365.0) AS mean_age,
  max(date_diff('day', born, elected)) / 365.0 AS max_age,
  min(date_diff('day', born, elected)) / 365.0 AS min_age
FROM roster GROUP BY 1 ORDER BY 1"""

AGE_PROFILE_SERIES_SQL = ROSTER_CTE + f"""
, prof AS (
  SELECT year,
    sum(age_days) / (count(age_days) * 365.0) AS mean_age,
    max(age_days) / 365.0 AS max_age,
    min(age_days) / 365.0 AS min_age
  FROM panel GROUP BY year
)
SELECT year, 'max' AS series, max_age AS value FROM prof
UNION ALL SELECT year, 'mean', mean_age FROM prof
UNION ALL SELECT year, 'min', min_age FROM prof"""


def _describe_sql(values: str, source: str, scale: str) -> str:
    return ROSTER_CTE + f"""
SELECT count({values}) AS count, (count(*) - count({values}))::BIGINT AS null_count,
  sum({values}) / count({values}) / {scale} AS mean,
  stddev_samp({values}) / {scale} AS std,
  min({values}) / {scale} AS min,
  quantile_cont({values}, 0.25) / {scale} AS q25,
  quantile_cont({values}, 0.5) / {scale} AS median,
  quantile_cont({values}, 0.75) / {scale} AS q75,
  max({values}) / {scale} AS max
FROM {source}"""


DESCRIBE_AGE_SQL = _describe_sql("age_days", "panel", "365.0")
DESCRIBE_TENURE_SQL = _describe_sql(
    "days", "(SELECT date_diff('day', started, closed) AS days FROM roster)", "1.0"
)

LIST_WOMEN_SQL = ROSTER_CTE + "SELECT entity_id, name FROM roster WHERE sex = 'W'"

STILL_ALIVE_SQL = ROSTER_CTE + "SELECT entity_id, name, born, elected, ended FROM roster WHERE died IS NULL"

DIED_IN_OFFICE_SQL = ROSTER_CTE + "SELECT entity_id, name FROM roster WHERE died = closed"

START_BEFORE_ELECTION_SQL = ROSTER_CTE + """
SELECT entity_id, name, elected, started, date_diff('day', started, elected) AS days_early
FROM roster WHERE started < elected"""

SPAN_DATE_DISAGREEMENTS_SQL = ROSTER_CTE + """
SELECT entity_id, first_year, year(started)::BIGINT AS start_year, last_year,
  year(ended)::BIGINT AS end_year
FROM roster
WHERE first_year <> year(started) OR (ended IS NOT NULL AND last_year <> year(ended))"""

HOLDERS_ON_DATE_SQL = ROSTER_CTE + """
SELECT party, count(*) AS holders FROM roster
WHERE started <= DATE '1950-06-30' AND DATE '1950-06-30' < closed GROUP BY party"""

ENTRIES_AND_EXITS_PER_YEAR_SQL = ROSTER_CTE + """
, ev AS (
  SELECT year(started)::BIGINT AS year, 1 AS entry, 0 AS exit FROM roster
  UNION ALL SELECT year(ended)::BIGINT, 0, 1 FROM roster WHERE ended IS NOT NULL
)
SELECT year, sum(entry)::BIGINT AS entries, sum(exit)::BIGINT AS exits FROM ev GROUP BY year ORDER BY year"""

def _tenure_by_sql(column: str) -> str:
    days = "date_diff('day', started, closed)"
    return ROSTER_CTE + f"""
SELECT {column}, count(*) AS people, avg({days}) AS mean_days,
  max({days}) AS max_days, min({days}) AS min_days
FROM roster GROUP BY {column} ORDER BY people DESC, {column} ASC NULLS LAST"""


TENURE_BY_PARTY_SQL = _tenure_by_sql("party")

TENURE_BY_REGION_SQL = _tenure_by_sql("region")

ROSTER_FREQUENCY_PROFILE_SQL = ROSTER_CTE + """
SELECT 'party' AS dimension, party AS value, count(*) AS count FROM roster GROUP BY 2
UNION ALL SELECT 'sex', sex, count(*) FROM roster GROUP BY 2
UNION ALL SELECT 'region', region, count(*) FROM roster GROUP BY 2
UNION ALL SELECT 'election_month', month(elected)::VARCHAR, count(*) FROM roster GROUP BY 2
UNION ALL SELECT 'birth_month', month(born)::VARCHAR, count(*) FROM roster GROUP BY 2"""

SEATS_BY_REGION_PER_YEAR_SQL = ROSTER_CTE + """
SELECT p.year, r.region, count(*) AS count
FROM panel p JOIN roster r ON r.entity_id = p.entity_id GROUP BY p.year, r.region"""


def _reason(cond: str, label: str) -> str:
    return f"CASE WHEN {cond} THEN '{label}' END"


_REASONS = ", ".join(
    [
        _reason(f"{t}_text IS NOT NULL AND {c} IS NULL", f"invalid_date:{t}")
        for c, t in [("elected", "elected"), ("ended", "retired"), ("started", "first_day"), ("born", "born"), ("died", "died")]
    ]
    + [
        _reason("first_year IS NULL OR last_year IS NULL", "invalid_span:years"),
        _reason("birth_year IS NULL OR last_life_year IS NULL", "invalid_span:life"),
        _reason(
            f"greatest(first_year, last_year, birth_year, last_life_year) > {AS_OF_YEAR}", "span_after_as_of"
        ),
        _reason("born_text IS NULL", "missing_date:born"),
        _reason("elected_text IS NULL", "missing_date:elected"),
        _reason("born > elected", "born_after_elected"),
        _reason(f"elected > coalesce(ended, {AS_OF})", "ended_before_elected"),
    ]
)

ROSTER_EXCLUSIONS_SQL = ROSTER_CTE + f"""
, reasons AS (SELECT number, name, list_filter([{_REASONS}], lambda x: x IS NOT NULL) AS rs FROM spanned)
SELECT number, name, unnest(rs) AS reason FROM reasons WHERE len(rs) > 0"""
