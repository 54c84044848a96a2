"""Jobs over raw and merged sources against their reference SQL."""

from __future__ import annotations

import os

import pytest

from rolespan.jobs import source_jobs as S
from rolespan.plans import linked_sql as LQ
from rolespan.plans import sources_sql as Q
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

CASES = {
    "latest_register": (S.latest_register, Q.LATEST_REGISTER_SQL),
    "integrate_sources": (S.integrate_sources, Q.INTEGRATE_SOURCES_SQL),
    "join_on_name": (S.join_on_name, Q.JOIN_ON_NAME_SQL),
    "join_on_id": (S.join_on_id, Q.JOIN_ON_ID_SQL),
    "join_cardinality_check": (S.join_cardinality_check, Q.JOIN_CARDINALITY_CHECK_SQL),
    "join_coverage_check": (S.join_coverage_check, Q.JOIN_COVERAGE_CHECK_SQL),
    "join_key_report": (S.join_key_report, Q.JOIN_KEY_REPORT_SQL),
    "close_open_intervals": (S.close_open_intervals, Q.CLOSE_OPEN_INTERVALS_SQL),
    "check_open_count": (S.check_open_count, Q.CHECK_OPEN_COUNT_SQL),
    "check_not_null": (S.check_not_null, Q.CHECK_NOT_NULL_SQL),
    "check_end_after_election": (S.check_end_after_election, Q.CHECK_END_AFTER_ELECTION_SQL),
    "check_election_after_birth": (S.check_election_after_birth, Q.CHECK_ELECTION_AFTER_BIRTH_SQL),
    "roster_quality_report": (S.roster_quality_report, Q.ROSTER_QUALITY_REPORT_SQL),
    "region_code_disagreements": (S.region_code_disagreements, Q.REGION_CODE_DISAGREEMENTS_SQL),
    "end_date_disagreements": (S.end_date_disagreements, Q.END_DATE_DISAGREEMENTS_SQL),
    "swapped_record_suspects": (S.swapped_record_suspects, Q.SWAPPED_RECORD_SUSPECTS_SQL),
    "name_spelling_mismatches": (S.name_spelling_mismatches, Q.NAME_SPELLING_MISMATCHES_SQL),
    "normalized_name_matches": (S.normalized_name_matches, Q.NORMALIZED_NAME_MATCHES_SQL),
    "parse_register_dates": (S.parse_register_dates, Q.PARSE_REGISTER_DATES_SQL),
    "register_version_changes": (S.register_version_changes, Q.REGISTER_VERSION_CHANGES_SQL),
    "register_summary_counts": (S.register_summary_counts, Q.REGISTER_SUMMARY_COUNTS_SQL),
    "register_epoch_days": (S.register_epoch_days, Q.REGISTER_EPOCH_DAYS_SQL),
    "normalize_names": (S.normalize_names, Q.NORMALIZE_NAMES_SQL),
    "unknown_region_labels": (S.unknown_region_labels, Q.UNKNOWN_REGION_LABELS_SQL),
    "quarantine_bad_fields": (S.quarantine_bad_fields, Q.QUARANTINE_BAD_FIELDS_SQL),
    "repeated_rows": (S.repeated_rows, Q.REPEATED_ROWS_SQL),
    "null_counts": (S.null_counts, Q.NULL_COUNTS_SQL),
    "table_shape": (S.table_shape, Q.TABLE_SHAPE_SQL),
    "parse_year_span": (S.parse_year_span, Q.PARSE_YEAR_SPAN_SQL),
    "parse_life_span": (S.parse_life_span, Q.PARSE_LIFE_SPAN_SQL),
    "person_crosswalk": (S.person_crosswalk, LQ.PERSON_CROSSWALK_SQL),
    "roster_release_changes": (S.roster_release_changes, LQ.ROSTER_RELEASE_CHANGES_SQL),
    "linked_roster": (S.linked_roster, LQ.LINKED_ROSTER_SQL),
    "roster_gaps_filled": (S.roster_gaps_filled, LQ.ROSTER_GAPS_FILLED_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    d = os.path.join(data_root(), request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    job, sql = CASES[name]
    assert_same_rows(job(spark, d), con, sql)
