"""Jobs over the raw and merged sources: joins, key reports, rules, audits and quarantines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


from rolespan.operators.quality import check, enforce, enforce_empty
from rolespan.plans import crosswalk as X
from rolespan.plans import linked as N
from rolespan.plans import merged as M
from rolespan.plans import raw as W
from rolespan.plans import register as G
from rolespan.plans import releases as E
from rolespan.plans import rules
from rolespan.plans.roster import (
    INTEGRATED_COLUMNS,
    excluded_people,
    integrate_sources as _integrate,
    latest_register as _latest,
    parsed_people,
    roster_from_parsed,
)
from rolespan.settings import DEFAULT_AS_OF, DEFAULT_EXPECTED_OPEN, run_dir
from rolespan.sources.tables import read_sources

# Captures from here on belong to the new release when two releases are compared.
DEFAULT_CUT = dt.datetime(2026, 7, 1)


def latest_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(read_sources(spark, tables_dir).register)


def integrate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _integrate(read_sources(spark, tables_dir))


def integrate_with_key_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The merged rows and the report of repeated and unmatched keys of both joins."""
    tables = read_sources(spark, tables_dir)
    return _integrate(tables), M.join_key_report(tables)


def join_on_name(spark, tables_dir):
    return M.join_on_name(read_sources(spark, tables_dir))


def join_on_id(spark, tables_dir):
    return M.join_on_id(read_sources(spark, tables_dir))


def join_cardinality_check(spark, tables_dir):
    return M.join_cardinality_check(read_sources(spark, tables_dir))


def join_coverage_check(spark, tables_dir):
    return M.join_coverage_check(read_sources(spark, tables_dir))


def join_key_report(spark, tables_dir):
    return M.join_key_report(read_sources(spark, tables_dir))


def close_open_intervals(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF):
    return G.close_open_intervals(read_sources(spark, tables_dir).register, as_of)


def _rule_report(spark, tables_dir, rule, enforced: bool) -> DataFrame:
    report = check(_integrate(read_sources(spark, tables_dir)), [rule])
    return enforce(report) if enforced else report


def check_open_count(spark, tables_dir, expected_open: int = DEFAULT_EXPECTED_OPEN, enforced: bool = False):
    return _rule_report(spark, tables_dir, rules.open_count_rule(expected_open), enforced)


def check_not_null(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF, enforced: bool = False):
    return _rule_report(spark, tables_dir, rules.closed_not_null_rule(as_of), enforced)


def check_end_after_election(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF, enforced: bool = False):
    return _rule_report(spark, tables_dir, rules.end_after_election_rule(as_of), enforced)


def check_election_after_birth(spark, tables_dir, enforced: bool = False):
    return _rule_report(spark, tables_dir, rules.election_after_birth_rule(), enforced)


def roster_quality_report(
    spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF, expected_open: int = DEFAULT_EXPECTED_OPEN, enforced: bool = False
):
    report = rules.roster_quality_report(_integrate(read_sources(spark, tables_dir)), as_of, expected_open)
    return enforce(report) if enforced else report


def build_roster(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    expected_open: int = DEFAULT_EXPECTED_OPEN,
    strict: bool = False,
) -> DataFrame:
    """Build the validated roster and write it with its three reports.

    Writes, below ``out_dir`` (a fresh folder under the shared folder when
    not given): ``roster``, ``key_report`` (repeated and unmatched names and
    numbers), ``quarantine`` (excluded people with the reason) and
    ``quality_report`` (open count and date-order rules). With ``strict``,
    fails after writing when any report is non-empty or a rule failed.
    Returns the written roster, read back, so later steps start from the
    table rather than from the whole lineage.
    """
    out = out_dir or run_dir(spark, "roster")
    tables = read_sources(spark, tables_dir)
    integrated = _integrate(tables)
    parsed = parsed_people(integrated, as_of).persist()
    try:
        roster_from_parsed(parsed).write.mode("overwrite").parquet(f"{out}/roster")
        excluded_people(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        M.join_key_report(tables).write.mode("overwrite").parquet(f"{out}/key_report")
        # The parsed rows carry the merged columns, so the rules read the cached rows again.
        merged = parsed.select(*INTEGRATED_COLUMNS)
        rules.roster_quality_report(merged, as_of, expected_open).write.mode("overwrite").parquet(
            f"{out}/quality_report"
        )
    finally:
        parsed.unpersist()
    if strict:
        enforce(spark.read.parquet(f"{out}/quality_report"))
        enforce_empty(spark.read.parquet(f"{out}/key_report"), "join keys break the one-to-one joins")
        enforce_empty(spark.read.parquet(f"{out}/quarantine"), "people excluded from the roster")
    return spark.read.parquet(f"{out}/roster")


def prepare_roster(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF):
    return build_roster(spark, tables_dir, as_of=as_of)


def region_code_disagreements(spark, tables_dir):
    return M.region_code_disagreements(read_sources(spark, tables_dir))


def end_date_disagreements(spark, tables_dir):
    return M.end_date_disagreements(read_sources(spark, tables_dir))


def name_spelling_mismatches(spark, tables_dir):
    return M.name_spelling_mismatches(read_sources(spark, tables_dir))


def normalized_name_matches(spark, tables_dir):
    return M.normalized_name_matches(read_sources(spark, tables_dir))


def swapped_record_suspects(spark, tables_dir):
    return M.swapped_record_suspects(read_sources(spark, tables_dir))


def parse_register_dates(spark, tables_dir, strict: bool = False):
    return G.parse_register_dates(read_sources(spark, tables_dir).register, strict)


def register_version_changes(spark, tables_dir):
    return G.register_version_changes(read_sources(spark, tables_dir).register)


def approx_distinct_names(spark, tables_dir):
    return G.approx_distinct_names(read_sources(spark, tables_dir).register)


def register_summary_counts(spark, tables_dir):
    return G.register_summary_counts(read_sources(spark, tables_dir).register)[1]


def register_with_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register's rows with the days from election to end, null where a date is missing or invalid."""
    return G.register_summary_counts(read_sources(spark, tables_dir).register)[0]


def register_epoch_days(spark, tables_dir):
    return G.register_epoch_days(read_sources(spark, tables_dir).register)


def normalize_names(spark, tables_dir):
    return G.normalize_names(read_sources(spark, tables_dir).register)


def unknown_region_labels(spark, tables_dir):
    t = read_sources(spark, tables_dir)
    return G.unknown_region_labels(t.register, t.domain)


def quarantine_unknown_regions(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Write register rows with an unknown region label to a quarantine table; return the label report."""
    t = read_sources(spark, tables_dir)
    out = out_dir or run_dir(spark, "unknown_regions")
    G.rows_with_unknown_label(t.register, t.domain).write.mode("overwrite").parquet(f"{out}/quarantine")
    return G.unknown_region_labels(t.register, t.domain)


def quarantine_bad_fields(spark, tables_dir):
    return W.quarantine_bad_fields(read_sources(spark, tables_dir))


def repeated_rows(spark, tables_dir):
    return W.repeated_rows_report(read_sources(spark, tables_dir))


def write_deduplicated(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Write each source once more with whole-row repeats removed; return the repeat report."""
    t = read_sources(spark, tables_dir)
    out = out_dir or run_dir(spark, "deduplicated")
    for name, df in t.by_name().items():
        df.dropDuplicates().write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return W.repeated_rows_report(t)


def null_counts(spark, tables_dir):
    return W.null_counts_report(read_sources(spark, tables_dir))


def table_shape(spark, tables_dir):
    return W.table_shapes(read_sources(spark, tables_dir))


def source_schema_check(spark, tables_dir, enforced: bool = False):
    report = W.schema_check(spark, read_sources(spark, tables_dir))
    return W.enforce_schema(report) if enforced else report


def parse_year_span(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF, strict: bool = False):
    return W.parse_year_span(read_sources(spark, tables_dir).spans, as_of, strict)


def parse_life_span(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF):
    return W.parse_life_span(read_sources(spark, tables_dir).spans, as_of)


def roster_exclusions(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF):
    """Merged people left out of the roster, one row per person and failed rule."""
    return excluded_people(parsed_people(_integrate(read_sources(spark, tables_dir)), as_of))


def person_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People linked across the three sources by name and dates."""
    return X.person_crosswalk(read_sources(spark, tables_dir))


def unlinked_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans, life records and register entries that the crosswalk leaves without a link."""
    return X.unlinked_people(read_sources(spark, tables_dir))


def roster_release_changes(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, cut: dt.datetime = DEFAULT_CUT
) -> DataFrame:
    """People added and removed, and fields changed, by the captures recorded from ``cut`` on."""
    tables = read_sources(spark, tables_dir)
    new = roster_from_parsed(parsed_people(_integrate(tables), as_of))
    return E.roster_changes(E.release(tables, cut, as_of), new)


def linked_roster(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the roster of people linked by name and dates, and a quarantine of those left out; return the roster."""
    out, tables = out_dir or run_dir(spark, "linked_roster"), read_sources(spark, tables_dir)
    people = N.linked_people(tables, as_of).persist()
    try:
        N.linked_roster(tables, people, as_of).write.mode("overwrite").parquet(f"{out}/roster")
        excluded_people(people).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        people.unpersist()
    return spark.read.parquet(f"{out}/roster")


def roster_gaps_filled(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Complete missing parties and regions from the codes in the life records; write the codes' parties."""
    out, tables = out_dir or run_dir(spark, "party_codes"), read_sources(spark, tables_dir)
    people = N.people_with_codes(tables, as_of)
    N.party_of_codes(people).write.mode("overwrite").parquet(f"{out}/party_codes")
    return N.roster_gaps_filled(people, spark.read.parquet(f"{out}/party_codes"), tables.domain)
