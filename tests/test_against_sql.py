"""Compare jobs that can be expressed in plain SQL with their DuckDB reference queries."""

import pytest

from arpent.queries import (
    addresses,
    addresses_sql,
    clusters,
    clusters_sql,
    labels,
    labels_sql,
    shapes,
    shapes_sql,
    streams,
    streams_sql,
)
from tests.helpers import to_multiset, run_sql

SQL_BY_JOB = {
    labels.label_zones: labels_sql.ZONE_LABELS,
    labels.addresses_in_zones: labels_sql.ADDRESSES_IN_ZONES,
    labels.zone_vote_counts: labels_sql.ZONE_VOTE_COUNTS,
    labels.zone_majority_codes: labels_sql.ZONE_MAJORITY_CODES,
    labels.label_rule_conflicts: labels_sql.LABEL_RULE_CONFLICTS,
    labels.misplaced_addresses: labels_sql.MISPLACED_ADDRESSES,
    clusters.clustering_candidates: clusters_sql.CLUSTERING_CANDIDATES,
    shapes.boundary_key_violations: shapes_sql.KEY_VIOLATIONS,
    addresses.addresses_within_radius: addresses_sql.ADDRESSES_WITHIN_RADIUS,
    addresses.isolated_address_codes: addresses_sql.ISOLATED_ADDRESS_CODES,
    addresses.projection_choice_audit: addresses_sql.PROJECTION_CHOICE_AUDIT,
    addresses.registry_address_reconciliation: addresses_sql.REGISTRY_RECONCILIATION,
    addresses.split_streets: addresses_sql.SPLIT_STREETS,
    addresses.merge_address_changes: addresses_sql.MERGED_ADDRESSES,
    streams.stream_daily_code_activity: streams_sql.DAILY_CODE_ACTIVITY,
    streams.stream_unknown_code_alerts: streams_sql.UNKNOWN_CODE_ALERTS,
    streams.stream_locate_changes: streams_sql.LOCATED_CHANGES,
    streams.stream_zone_labels: streams_sql.CURRENT_ZONE_LABELS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, result, folder):
    expected = run_sql(SQL_BY_JOB[job], folder)
    assert list(map(list, result(job)[:1])) == list(map(list, expected[:1]))
    assert to_multiset(result(job)) == to_multiset(expected)
