"""Reference SQL (DuckDB dialect) for the jobs over raw and merged sources.

Same conventions as :mod:`rolespan.plans.roster_sql`: views named after the
sources, default as-of date and expected open count.
"""

from __future__ import annotations

from rolespan.plans.roster_sql import (
    AS_OF,
    AS_OF_YEAR,
    INTEGRATED_CTE,
    LATEST_REGISTER_CTE,
    NAME_SIDES_CTE,
    dmy_sql,
    int_sql,
    reorder_sql,
)
from rolespan.settings import DEFAULT_EXPECTED_OPEN

ISO_TS = "strftime(recorded_at, '%Y-%m-%dT%H:%M:%S.%f')"

LATEST_REGISTER_SQL = f"WITH {LATEST_REGISTER_CTE} SELECT * FROM latest"

INTEGRATE_SOURCES_SQL = f"WITH {INTEGRATED_CTE} SELECT * FROM integrated"

JOIN_ON_NAME_SQL = f"""WITH {LATEST_REGISTER_CTE}
SELECT {reorder_sql('l.name')} AS name, s.number, l.party, l.canton, l.elected, l.retired, s.years, s.life
FROM latest l JOIN office_spans s ON {reorder_sql('l.name')} = s.name
WHERE NOT l.conflict"""

JOIN_ON_ID_SQL = """
SELECT s.number, s.name AS spans_name, r.name AS records_name, r.born, r.died
FROM office_spans s JOIN life_records r ON s.number = r.number"""

_NUMBER_COUNTS_ALL = """
nl AS (SELECT number::VARCHAR AS key, count(*) AS n FROM office_spans GROUP BY number),
nr AS (SELECT number::VARCHAR AS key, count(*) AS n FROM life_records GROUP BY number)"""

JOIN_CARDINALITY_CHECK_SQL = f"""WITH {NAME_SIDES_CTE}, {_NUMBER_COUNTS_ALL}
SELECT 'name' AS join_name, 'left' AS side, key, n AS count FROM lcount WHERE n > 1
UNION ALL SELECT 'name', 'right', key, n FROM rcount WHERE n > 1
UNION ALL SELECT 'number', 'left', key, n FROM nl WHERE n > 1
UNION ALL SELECT 'number', 'right', key, n FROM nr WHERE n > 1"""

JOIN_COVERAGE_CHECK_SQL = f"""WITH {NAME_SIDES_CTE}, {_NUMBER_COUNTS_ALL}
SELECT 'name' AS join_name, 'left' AS side, key FROM lcount WHERE key NOT IN (SELECT key FROM rcount)
UNION ALL SELECT 'name', 'right', key FROM rcount WHERE key NOT IN (SELECT key FROM lcount)
UNION ALL SELECT 'number', 'left', key FROM nl WHERE key NOT IN (SELECT key FROM nr)
UNION ALL SELECT 'number', 'right', key FROM nr WHERE key NOT IN (SELECT key FROM nl)"""

JOIN_KEY_REPORT_SQL = f"""WITH {NAME_SIDES_CTE},
good AS (SELECT l.key FROM lcount l JOIN rcount r ON l.key = r.key WHERE l.n = 1 AND r.n = 1),
nl AS (
  SELECT number::VARCHAR AS key, count(*) AS n FROM office_spans
  WHERE name IN (SELECT key FROM good) GROUP BY number
),
nr AS (SELECT number::VARCHAR AS key, count(*) AS n FROM life_records GROUP BY number)
SELECT 'name' AS join_name, 'left' AS side, key, 'repeated' AS problem, n AS count FROM lcount WHERE n > 1
UNION ALL SELECT 'name', 'right', key, 'repeated', n FROM rcount WHERE n > 1
UNION ALL SELECT 'name', 'left', key, 'unmatched', n FROM lcount WHERE key NOT IN (SELECT key FROM rcount)
UNION ALL SELECT 'name', 'right', key, 'unmatched', n FROM rcount WHERE key NOT IN (SELECT key FROM lcount)
UNION ALL SELECT 'number', 'left', key, 'repeated', n FROM nl WHERE n > 1
UNION ALL SELECT 'number', 'right', key, 'repeated', n FROM nr WHERE n > 1
UNION ALL SELECT 'number', 'left', key, 'unmatched', n FROM nl WHERE key NOT IN (SELECT key FROM nr)
UNION ALL SELECT 'number', 'right', key, 'unmatched', n FROM nr WHERE key NOT IN (SELECT key FROM nl)"""

CLOSE_OPEN_INTERVALS_SQL = f"""WITH {LATEST_REGISTER_CTE}
SELECT name, {dmy_sql('retired')} AS ended, coalesce({dmy_sql('retired')}, {AS_OF}) AS closed,
  {dmy_sql('retired')} IS NULL AS is_open
FROM latest WHERE NOT conflict AND (retired IS NULL OR {dmy_sql('retired')} IS NOT NULL)"""

_CLOSED = f"(CASE WHEN retired_text IS NULL THEN {AS_OF} ELSE {dmy_sql('retired_text')} END)"
_OPEN_COUNT = f"SELECT 'open_count' AS rule, count(*) FILTER (WHERE retired_text IS NULL) AS observed, {DEFAULT_EXPECTED_OPEN}::BIGINT AS expected FROM integrated"
_NULL_END = _OPEN_COUNT.replace("retired_text IS NULL", f"{dmy_sql('retired_text')} IS NULL")
_NOT_NULL = f"SELECT 'closed_not_null', count(*) FILTER (WHERE {_CLOSED} IS NULL), 0::BIGINT FROM integrated"
_END_AFTER = (
    f"SELECT 'end_after_election', count(*) FILTER (WHERE coalesce({dmy_sql('retired_text')}, {AS_OF}) < {dmy_sql('elected_text')}), 0::BIGINT FROM integrated"
)
_AFTER_BIRTH = (
    "SELECT 'election_after_birth', count(*) FILTER (WHERE "
    f"{dmy_sql('elected_text')} < {dmy_sql('born_text')}), 0::BIGINT FROM integrated"
)


def _rules_sql(*parts: str) -> str:
    body = " UNION ALL ".join(parts)
    return f"WITH {INTEGRATED_CTE}, rep(rule, observed, expected) AS ({body}) SELECT rule, observed, expected, observed = expected AS passed FROM rep"


CHECK_OPEN_COUNT_SQL = _rules_sql(_OPEN_COUNT)
CHECK_NOT_NULL_SQL = _rules_sql(_NOT_NULL)
CHECK_END_AFTER_ELECTION_SQL = _rules_sql(_END_AFTER)
CHECK_ELECTION_AFTER_BIRTH_SQL = _rules_sql(_AFTER_BIRTH)
ROSTER_QUALITY_REPORT_SQL = _rules_sql(_NULL_END, _NOT_NULL, _END_AFTER, _AFTER_BIRTH)

REGION_CODE_DISAGREEMENTS_SQL = f"""WITH {INTEGRATED_CTE},
codes AS (SELECT canton AS label, min(code) AS code FROM canton_domain GROUP BY canton HAVING count(*) = 1)
SELECT i.number, i.canton, c.code AS register_code, r.canton_code AS records_code
FROM integrated i JOIN life_records r ON r.number = i.number
LEFT JOIN codes c ON c.label = i.canton
WHERE c.code IS DISTINCT FROM r.canton_code"""

END_DATE_DISAGREEMENTS_SQL = f"""WITH {INTEGRATED_CTE}
SELECT i.number, {dmy_sql('i.retired_text')} AS register_end, {dmy_sql('r.in_office_until')} AS records_end,
  date_diff('day', {dmy_sql('i.retired_text')}, {dmy_sql('r.in_office_until')}) AS diff_days
FROM integrated i JOIN life_records r ON r.number = i.number
WHERE {dmy_sql('i.retired_text')} IS DISTINCT FROM {dmy_sql('r.in_office_until')}"""

SWAPPED_RECORD_SUSPECTS_SQL = f"""WITH {INTEGRATED_CTE},
suspects AS (
  SELECT i.number, i.name, r.name AS records_name, i.life, i.born_text, i.died_text,
    {dmy_sql('i.elected_text')} AS register_elected, {dmy_sql('r.elected')} AS records_elected,
    {dmy_sql('i.retired_text')} AS register_end, {dmy_sql('r.in_office_until')} AS records_end
  FROM integrated i JOIN life_records r ON r.number = i.number
  WHERE {int_sql("split_part(i.life, '–', 1)")} <> year({dmy_sql('i.born_text')})
    OR {int_sql("split_part(i.life, '–', -1)")} <> year({dmy_sql('i.died_text')}))
SELECT a.number, CASE WHEN count(b.number) = 1 THEN min(b.number) END AS partner_number,
  count(b.number) AS candidates, a.* EXCLUDE (number)
FROM suspects a LEFT JOIN suspects b ON b.register_elected = a.records_elected
  AND b.records_elected = a.register_elected AND a.register_elected <> a.records_elected
GROUP BY ALL"""

NAME_SPELLING_MISMATCHES_SQL = """
SELECT DISTINCT s.number, s.name AS spans_name, r.name AS records_name
FROM office_spans s JOIN life_records r ON s.number = r.number WHERE s.name <> r.name"""

_NF = "regexp_replace(trim(nfc_normalize({x}), ' '), ' {{2,}}', ' ', 'g')"

NORMALIZED_NAME_MATCHES_SQL = f"""WITH {LATEST_REGISTER_CTE},
rn AS (SELECT DISTINCT {reorder_sql('name')} AS register_name FROM latest),
rf AS (
  SELECT {_NF.format(x='register_name')} AS form, max(register_name) AS register_name
  FROM rn GROUP BY 1 HAVING count(*) = 1
)
SELECT s.number, s.name AS spans_name, rf.register_name
FROM office_spans s JOIN rf ON {_NF.format(x='s.name')} = rf.form
WHERE s.name NOT IN (SELECT register_name FROM rn)"""

PARSE_REGISTER_DATES_SQL = f"""
WITH t AS (
  SELECT elected AS text FROM office_register UNION SELECT retired FROM office_register
  UNION SELECT first_day FROM office_register
)
SELECT text, {dmy_sql('text')} AS parsed FROM t WHERE text IS NOT NULL"""

_VALUE_COLS = ["party", "canton", "elected", "retired", "sex", "first_day"]
_ORDER = ", ".join(["recorded_at"] + [f"{c} ASC NULLS FIRST" for c in _VALUE_COLS])
_LAGS = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _VALUE_COLS)
_CHANGES = " UNION ALL ".join(
    f"SELECT name, '{c}' AS column_name, prev_{c} AS old_value, {c} AS new_value, recorded_at AS changed_at "
    f"FROM pairs WHERE {c} IS DISTINCT FROM prev_{c}"
    for c in _VALUE_COLS
)
REGISTER_VERSION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM office_register),
pairs AS (
  SELECT *, lag(recorded_at) OVER w AS prev_at, {_LAGS}
  FROM d WINDOW w AS (PARTITION BY name ORDER BY {_ORDER})
  QUALIFY prev_at IS NOT NULL AND prev_at <> recorded_at
)
{_CHANGES}"""

REGISTER_SUMMARY_COUNTS_SQL = """
SELECT 'sex' AS dimension, sex AS value, count(*) AS count FROM office_register GROUP BY 2
UNION ALL SELECT 'party', party, count(*) FROM office_register GROUP BY 2
UNION ALL SELECT 'canton', canton, count(*) FROM office_register GROUP BY 2"""

REGISTER_EPOCH_DAYS_SQL = f"""
SELECT name, recorded_at,
  date_diff('day', DATE '1970-01-01', {dmy_sql('elected')})::INTEGER AS elected_day,
  date_diff('day', DATE '1970-01-01', {dmy_sql('retired')})::INTEGER AS retired_day,
  date_diff('day', {dmy_sql('elected')}, {dmy_sql('retired')})::INTEGER AS days_in_office
FROM office_register"""

NORMALIZE_NAMES_SQL = f"SELECT DISTINCT name AS raw_name, {reorder_sql('name')} AS normalized FROM office_register"

UNKNOWN_REGION_LABELS_SQL = """
SELECT canton, count(*) AS rows FROM office_register
WHERE canton IS NOT NULL AND canton NOT IN (SELECT canton FROM canton_domain WHERE canton IS NOT NULL)
GROUP BY canton"""

_DMY_OK = "({c} IS NULL OR " + "{parsed} IS NOT NULL)"
_SPAN_OK = "({c} IS NULL OR regexp_full_match({c}, '[0-9]+–[0-9]*'))"


def _bad_sql(table: str, key: str, cols: list[str], ok) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source, {key} AS row_key, '{c}' AS column_name, {c} AS value "
        f"FROM {table} WHERE NOT {ok(c)}"
        for c in cols
    )


QUARANTINE_BAD_FIELDS_SQL = " UNION ALL ".join(
    [
        _bad_sql(
            "office_register",
            f"name || '|' || {ISO_TS}",
            ["elected", "retired", "first_day"],
            lambda c: _DMY_OK.format(c=c, parsed=dmy_sql(c)),
        ),
        _bad_sql("office_spans", "number::VARCHAR", ["years", "life"], lambda c: _SPAN_OK.format(c=c)),
        _bad_sql(
            "life_records",
            "number::VARCHAR",
            ["born", "elected", "in_office_until", "died"],
            lambda c: _DMY_OK.format(c=c, parsed=dmy_sql(c)),
        ),
    ]
)

REPEATED_ROWS_SQL = f"""
SELECT 'office_register' AS table_name, name || '|' || {ISO_TS} AS row_key, count(*) AS copies
FROM office_register GROUP BY name, party, canton, elected, retired, sex, first_day, recorded_at
HAVING count(*) > 1
UNION ALL SELECT 'office_spans', number::VARCHAR, count(*) FROM office_spans
GROUP BY number, years, name, life HAVING count(*) > 1
UNION ALL SELECT 'life_records', number::VARCHAR, count(*) FROM life_records
GROUP BY number, name, born, party_code, canton_code, origin, elected, in_office_until, died HAVING count(*) > 1
UNION ALL SELECT 'canton_domain', code, count(*) FROM canton_domain GROUP BY code, canton HAVING count(*) > 1"""


def _nulls_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
        for c in cols
    )


NULL_COUNTS_SQL = " UNION ALL ".join(
    [
        _nulls_sql("office_register", ["name", "party", "canton", "elected", "retired", "sex", "first_day", "recorded_at"]),
        _nulls_sql("office_spans", ["number", "years", "name", "life"]),
        _nulls_sql(
            "life_records",
            ["number", "name", "born", "party_code", "canton_code", "origin", "elected", "in_office_until", "died"],
        ),
    ]
)

TABLE_SHAPE_SQL = """
SELECT 'office_register' AS table_name, count(*) AS rows, 8::BIGINT AS columns FROM office_register
UNION ALL SELECT 'office_spans', count(*), 4 FROM office_spans
UNION ALL SELECT 'life_records', count(*), 9 FROM life_records
UNION ALL SELECT 'canton_domain', count(*), 2 FROM canton_domain"""

PARSE_YEAR_SPAN_SQL = f"""
WITH p AS (SELECT number, string_split(years, '–') AS yp FROM office_spans),
b AS (
  SELECT number, {int_sql('yp[1]')} AS first_year,
    CASE WHEN yp[-1] = '' THEN {AS_OF_YEAR} ELSE {int_sql('yp[-1]')} END AS last_year
  FROM p
)
SELECT number, first_year, last_year,
  CASE WHEN first_year IS NULL OR last_year IS NULL THEN NULL
       WHEN last_year < first_year THEN []::BIGINT[]
       ELSE range(first_year, last_year + 1) END AS active_years
FROM b"""

PARSE_LIFE_SPAN_SQL = f"""
WITH p AS (SELECT number, string_split(life, '–') AS lp FROM office_spans)
SELECT number, {int_sql('lp[1]')} AS birth_year,
  CASE WHEN lp[-1] = '' THEN {AS_OF_YEAR} ELSE {int_sql('lp[-1]')} END AS last_life_year
FROM p"""
