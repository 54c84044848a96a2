"""Reference SQL (DuckDB dialect) for linked people, releases and filled gaps."""

from __future__ import annotations

from rolespan.plans.roster_sql import AS_OF, AS_OF_YEAR, PREPARE_ROSTER_SQL, ROSTER_CTE, dmy_sql, int_sql, reorder_sql


def letters_sql(name: str) -> str:
    """The letters of a name without accents and initials."""
    plain = f"regexp_replace(lower(strip_accents({name})), '[^a-z .]', '', 'g')"
    words = f"list_filter(string_split({plain}, ' '), lambda w: NOT regexp_full_match(w, '[a-z]\\.'))"
    return f"replace(array_to_string({words}, ''), '.', '')"


_CROSSWALK_CTE = f"""
s AS (
  SELECT DISTINCT number, {letters_sql('name')} AS key, {int_sql("string_split(life, '–')[1]")} AS birth_year
  FROM office_spans
),
r AS (
  SELECT DISTINCT number AS record_number, {letters_sql('name')} AS key, year({dmy_sql('born')}) AS birth_year,
    {dmy_sql('elected')} AS elected
  FROM life_records
),
g AS (SELECT DISTINCT name AS register_name, {letters_sql(reorder_sql('name'))} AS key, {dmy_sql('elected')} AS elected FROM office_register),
su AS (SELECT * FROM s WHERE key != '' AND birth_year IS NOT NULL),
ru AS (SELECT * FROM r WHERE key != '' AND birth_year IS NOT NULL AND elected IS NOT NULL),
gu AS (SELECT * FROM g WHERE key != '' AND elected IS NOT NULL),
crosswalk AS (
  SELECT su.number, ru.record_number, gu.register_name, ru.elected, ru.key, ru.birth_year
  FROM (SELECT *, count(*) OVER (PARTITION BY key, birth_year) AS n FROM su) su
  JOIN (
    SELECT *, count(*) OVER (PARTITION BY key, birth_year) AS n, count(*) OVER (PARTITION BY key, elected) AS m FROM ru
  ) ru ON ru.key = su.key AND ru.birth_year = su.birth_year AND su.n = 1 AND ru.n = 1
  JOIN (SELECT *, count(*) OVER (PARTITION BY key, elected) AS m FROM gu) gu
    ON gu.key = ru.key AND gu.elected = ru.elected AND gu.m = 1 AND ru.m = 1
)"""

PERSON_CROSSWALK_SQL = f"WITH {_CROSSWALK_CTE} SELECT number, record_number, register_name, elected FROM crosswalk"

_CUT = "TIMESTAMP '2026-07-01 00:00:00'"
_OLD_ROSTER_SQL = PREPARE_ROSTER_SQL.replace(
    "FROM office_register", f"FROM (SELECT * FROM office_register WHERE recorded_at < {_CUT})"
)

ROSTER_RELEASE_CHANGES_SQL = f"""
WITH o AS ({_OLD_ROSTER_SQL}), n AS ({PREPARE_ROSTER_SQL})
SELECT entity_id, 'added' AS change, NULL AS column_name, NULL AS old_value, NULL AS new_value
FROM n WHERE entity_id NOT IN (SELECT entity_id FROM o)
UNION ALL SELECT entity_id, 'removed', NULL, NULL, NULL FROM o WHERE entity_id NOT IN (SELECT entity_id FROM n)
""" + "".join(
    f"UNION ALL SELECT entity_id, 'changed', '{c}', o.{c}::VARCHAR, n.{c}::VARCHAR "
    f"FROM o JOIN n USING (entity_id) WHERE o.{c} IS DISTINCT FROM n.{c}\n"
    for c in ("party", "region", "sex", "elected", "started", "ended")
)

ROSTER_GAPS_FILLED_SQL = ROSTER_CTE + """,
coded AS (SELECT r.*, l.party_code, l.canton_code FROM roster r JOIN life_records l ON l.number = r.entity_id),
votes AS (
  SELECT party_code, party, count(*) AS n FROM coded WHERE party IS NOT NULL AND party_code IS NOT NULL GROUP BY ALL
),
best AS (SELECT party_code, max(n) AS n FROM votes GROUP BY party_code),
code AS (
  SELECT party_code, min(party) AS code_party FROM votes JOIN best USING (party_code, n) GROUP BY party_code HAVING count(*) = 1
)
SELECT entity_id, coalesce(party, code_party) AS party, coalesce(region, d.canton) AS region,
  party IS NULL AND code_party IS NOT NULL AS party_filled, region IS NULL AND d.canton IS NOT NULL AS region_filled
FROM coded LEFT JOIN code USING (party_code) LEFT JOIN canton_domain d ON d.code = canton_code"""

LINKED_ROSTER_SQL = ROSTER_CTE + f""",
{_CROSSWALK_CTE},
caps AS (
  SELECT DISTINCT o.*, {dmy_sql('elected')} AS day FROM office_register o
  QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY name, {dmy_sql('elected')})
),
one_cap AS (SELECT * FROM caps QUALIFY count(*) OVER (PARTITION BY name, day) = 1),
lives AS (
  SELECT DISTINCT number AS record_number, {letters_sql('name')} AS key, {dmy_sql('born')} AS born,
    {dmy_sql('elected')} AS day, coalesce({dmy_sql('died')}::VARCHAR, died) AS died_text
  FROM life_records
),
one_life AS (SELECT * FROM lives QUALIFY count(*) OVER (PARTITION BY record_number, key, year(born), day) = 1),
joined AS (
  SELECT x.number, {reorder_sql('x.register_name')} AS name, c.party, c.canton, c.sex, c.day AS elected,
    {dmy_sql('c.first_day')} AS started, {dmy_sql('c.retired')} AS ended, c.first_day, c.retired,
    l.born, try_cast(l.died_text AS DATE) AS died, l.died_text,
    {int_sql("string_split(o.years, '–')[1]")} AS first_year,
    CASE WHEN string_split(o.years, '–')[-1] = '' THEN {AS_OF_YEAR} ELSE {int_sql("string_split(o.years, '–')[-1]")} END AS last_year,
    {int_sql("string_split(o.life, '–')[1]")} AS birth_year,
    CASE WHEN string_split(o.life, '–')[-1] = '' THEN {AS_OF_YEAR} ELSE {int_sql("string_split(o.life, '–')[-1]")} END AS last_life_year
  FROM crosswalk x
  JOIN one_cap c ON c.name = x.register_name AND c.day = x.elected
  JOIN one_life l ON l.record_number = x.record_number AND l.key = x.key AND year(l.born) = x.birth_year AND l.day = x.elected
  JOIN (SELECT DISTINCT * FROM office_spans) o ON o.number = x.number
),
valid AS (
  SELECT number AS entity_id, name, party, canton AS region, sex, elected, started, ended, coalesce(ended, {AS_OF}) AS closed,
    born, died, first_year, last_year,
    CASE WHEN last_year < first_year THEN []::BIGINT[] ELSE range(first_year, last_year + 1) END AS active_years, last_life_year
  FROM joined
  WHERE (first_day IS NULL OR started IS NOT NULL) AND (retired IS NULL OR ended IS NOT NULL)
    AND (died_text IS NULL OR died IS NOT NULL) AND birth_year IS NOT NULL
    AND greatest(first_year, last_year, birth_year, last_life_year) <= {AS_OF_YEAR}
    AND first_year IS NOT NULL AND last_year IS NOT NULL AND last_life_year IS NOT NULL
    AND born <= elected AND elected <= coalesce(ended, {AS_OF})
)
SELECT *, true AS linked FROM valid
UNION ALL
SELECT *, false FROM roster
WHERE entity_id NOT IN (SELECT number FROM crosswalk) AND entity_id NOT IN (SELECT record_number FROM crosswalk)
  AND name NOT IN (SELECT {reorder_sql('register_name')} FROM crosswalk)"""
