"""Each job against reference SQL written independently for DuckDB, on real-shaped test tables.

The reference statements sit next to the jobs (``*_SQL`` constants).  Rows are compared as
multisets, so row order never matters and repeated rows must repeat equally often.
"""

from __future__ import annotations

import os

import pytest

from cnpjflow.plans import analytics, cleansing, history, pipeline, releases, streams
from oracle import diff

PAIRS = [
    (pipeline.build_prospects, pipeline.PROSPECTS_SQL),
    (pipeline.build_leads, pipeline.LEADS_SQL),
    (pipeline.registry_to_leads_run, pipeline.LEADS_SQL),
    (pipeline.snapshot_registry_month, pipeline.SNAPSHOT_MONTH_SQL),
    (pipeline.prospects_by_release, pipeline.PROSPECTS_BY_RELEASE_SQL),
    (pipeline.export_segment_leads, pipeline.SEGMENT_LEADS_SQL),
    (pipeline.leads_by_city_activity, pipeline.LEADS_BY_CITY_ACTIVITY_SQL),
    (pipeline.segment_lead_counts, pipeline.SEGMENT_LEAD_COUNTS_SQL),
    (pipeline.leads_including_secondary_activity, pipeline.LEADS_WITH_SECONDARY_SQL),
    (pipeline.distinct_lead_contacts, pipeline.DISTINCT_LEAD_CONTACTS_SQL),
    (pipeline.new_leads_since_previous_release, pipeline.NEW_LEADS_SQL),
    (pipeline.enriched_prospects, pipeline.ENRICHED_PROSPECTS_SQL),
    (cleansing.validate_partner_cpf, cleansing.PARTNER_CPF_SQL),
    (cleansing.classify_establishment_phones, cleansing.PHONE_TYPES_SQL),
    (cleansing.validate_establishment_emails, cleansing.EMAILS_SQL),
    (cleansing.standardize_establishment_states, cleansing.STATES_SQL),
    (cleansing.strip_phone_country_code, cleansing.COUNTRY_CODE_SQL),
    (cleansing.validate_area_codes, cleansing.AREA_CODES_SQL),
    (cleansing.expand_street_types, cleansing.STREET_TYPES_SQL),
    (cleansing.strip_street_prefix, cleansing.STREET_PREFIX_SQL),
    (cleansing.cleanse_establishment_contacts, cleansing.CONTACTS_SQL),
    (cleansing.cleanse_establishment_addresses, cleansing.ADDRESSES_SQL),
    (cleansing.validate_registry_dates, cleansing.REGISTRY_DATES_SQL),
    (cleansing.parse_company_capital, cleansing.CAPITAL_SQL),
    (cleansing.normalize_phone_numbers, cleansing.PHONE_NUMBERS_SQL),
    (cleansing.validate_establishment_keys, cleansing.KEY_VERDICTS_SQL),
    (history.current_registry_snapshot, history.CURRENT_SNAPSHOT_SQL),
    (history.apply_monthly_release, history.CURRENT_SNAPSHOT_SQL),
    (history.release_status_changes, history.STATUS_CHANGES_SQL),
    (history.active_by_release_and_state, history.ACTIVE_BY_RELEASE_SQL),
    (history.duplicate_registry_rows, history.DUPLICATES_SQL),
    (history.registry_orphans, history.ORPHANS_SQL),
    (history.head_office_consistency, history.HEAD_OFFICE_SQL),
    (history.column_null_profile, history.NULL_PROFILE_SQL),
    (analytics.active_count_by_city_activity, analytics.ACTIVE_BY_CITY_ACTIVITY_SQL),
    (analytics.company_profile, analytics.COMPANY_PROFILE_SQL),
    (analytics.largest_chains_top_k, analytics.LARGEST_CHAINS_SQL),
    (analytics.partners_in_many_companies, analytics.PARTNERS_MANY_SQL),
    (analytics.shared_contact_emails, analytics.SHARED_EMAILS_SQL),
    (analytics.top_email_domains, analytics.TOP_DOMAINS_SQL),
    (analytics.openings_and_closures_by_month, analytics.OPENINGS_CLOSURES_SQL),
    (analytics.corporate_groups, analytics.CORPORATE_GROUPS_SQL),
    (analytics.ultimate_parent_company, analytics.ULTIMATE_PARENT_SQL),
    (analytics.secondary_activity_counts, analytics.SECONDARY_COUNTS_SQL),
    (analytics.area_code_state_mismatch, analytics.AREA_CODE_MISMATCH_SQL),
    (analytics.closure_age_by_activity, analytics.CLOSURE_AGE_SQL),
    (analytics.partners_per_company_distribution, analytics.PARTNERS_DISTRIBUTION_SQL),
    (analytics.companies_by_legal_form_and_size, analytics.LEGAL_FORM_SIZE_SQL),
    (analytics.capital_by_state, analytics.CAPITAL_BY_STATE_SQL),
    (streams.stream_current_establishments, history.CURRENT_SNAPSHOT_SQL),
    (streams.stream_segment_leads, pipeline.LEADS_SQL),
    (analytics.contact_quality_by_city, analytics.CONTACT_QUALITY_SQL),
    (pipeline.segment_leads_without_shared_emails, pipeline.LEADS_WITHOUT_SHARED_EMAILS_SQL),
    (analytics.beneficial_owners, analytics.BENEFICIAL_OWNERS_SQL),
    (analytics.establishment_survival, analytics.SURVIVAL_SQL),
    (analytics.restarted_businesses, analytics.RESTARTED_SQL),
    (releases.lead_suppression_list, releases.SUPPRESSION_SQL),
    (releases.registry_change_feed, releases.CHANGE_FEED_SQL),
    (releases.establishment_history, releases.HISTORY_SQL),
    (releases.branch_openings_by_chain, releases.BRANCH_OPENINGS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference(spark, tables, job, sql):
    problem = diff(job(spark, tables), tables, sql)
    assert problem is None, problem


SPREAD = [
    (pipeline.build_prospects, pipeline.PROSPECTS_SQL),
    (pipeline.build_leads, pipeline.LEADS_SQL),
    (pipeline.prospects_by_release, pipeline.PROSPECTS_BY_RELEASE_SQL),
    (pipeline.leads_by_city_activity, pipeline.LEADS_BY_CITY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", SPREAD, ids=[j.__name__ for j, _ in SPREAD])
def test_spread_joins_match_reference(spark, medium, job, sql):
    # A threshold of 20 rows gives the largest chains a grid of cells at this scale; the
    # result must not change.
    problem = diff(job(spark, medium, skew_rows=20), medium, sql)
    assert problem is None, problem
