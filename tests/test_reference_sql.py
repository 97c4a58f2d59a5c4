"""Each query against its reference SQL in DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from farehouse.plans import checks, currency, ingest, marts, staging, star
from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same

CASES = {
    "clean_bookings": (staging.clean_bookings_job, staging.CLEAN_BOOKINGS_SQL),
    "clean_tickets": (staging.clean_tickets_job, staging.CLEAN_TICKETS_SQL),
    "clean_segments": (staging.clean_segments_job, staging.CLEAN_SEGMENTS_SQL),
    "clean_rates": (staging.clean_rates_job, staging.CLEAN_RATES_SQL),
    "rate_asof_lookup": (currency.rate_asof_lookup_job, currency.RATE_ASOF_LOOKUP_SQL),
    "bookings_in_eur": (currency.bookings_in_eur_job, currency.BOOKINGS_IN_EUR_SQL),
    "fact_booking": (star.fact_booking_job, star.FACT_BOOKING_SQL),
    "bridge_ticket_passenger": (star.bridge_ticket_passenger_job, star.BRIDGE_TICKET_PASSENGER_SQL),
    "bridge_ticket_segment": (star.bridge_ticket_segment_job, star.BRIDGE_TICKET_SEGMENT_SQL),
    "linked_ticket_passenger": (star.linked_ticket_passenger_job, star.LINKED_TICKET_PASSENGER_SQL),
    "linked_ticket_segment": (star.linked_ticket_segment_job, star.LINKED_TICKET_SEGMENT_SQL),
    "bridge_surrogate_keys": (star.bridge_surrogate_keys_job, star.BRIDGE_SURROGATE_KEYS_SQL),
    "booking_meta_flat": (star.booking_meta_flat_job, star.BOOKING_META_FLAT_SQL),
    "segment_duration": (star.segment_duration_job, star.SEGMENT_DURATION_SQL),
    "vendor_issue_delay": (star.vendor_issue_delay_job, star.VENDOR_ISSUE_DELAY_SQL),
    "dim_partners": (star.dim_partners_job, star.DIM_PARTNERS_SQL),
    "mart_daily": (marts.mart_daily_job, marts.MART_DAILY_SQL),
    "mart_monthly": (marts.mart_monthly_job, marts.MART_MONTHLY_SQL),
    "kpi_total_bookings": (marts.kpi_total_bookings_job, marts.KPI_TOTAL_BOOKINGS_SQL),
    "kpi_ticket_revenue": (marts.kpi_ticket_revenue_job, marts.KPI_TICKET_REVENUE_SQL),
    "kpi_avg_passengers": (marts.kpi_avg_passengers_job, marts.KPI_AVG_PASSENGERS_SQL),
    "kpi_cancellation_rate": (marts.kpi_cancellation_rate_job, marts.KPI_CANCELLATION_RATE_SQL),
    "kpi_conversion_rate": (marts.kpi_conversion_rate_job, marts.KPI_CONVERSION_RATE_SQL),
    "route_popularity": (marts.route_popularity_job, marts.ROUTE_POPULARITY_SQL),
    "travel_mode_mix_monthly": (marts.travel_mode_mix_monthly_job, marts.TRAVEL_MODE_MIX_MONTHLY_SQL),
    "not_null_violations": (checks.not_null_violations_job, checks.NOT_NULL_VIOLATIONS_SQL),
    "unique_violations": (checks.unique_violations_job, checks.UNIQUE_VIOLATIONS_SQL),
    "relationship_violations": (checks.relationship_violations_job, checks.RELATIONSHIP_VIOLATIONS_SQL),
    "accepted_values_violations": (checks.accepted_values_violations_job, checks.ACCEPTED_VALUES_VIOLATIONS_SQL),
    "range_violations": (checks.range_violations_job, checks.RANGE_VIOLATIONS_SQL),
    "export_freshness": (checks.export_freshness_job, checks.EXPORT_FRESHNESS_SQL),
    "bookings_without_tickets": (checks.bookings_without_tickets_job, checks.BOOKINGS_WITHOUT_TICKETS_SQL),
    "bookings_without_passengers": (checks.bookings_without_passengers_job, checks.BOOKINGS_WITHOUT_PASSENGERS_SQL),
    "price_spike_days": (checks.price_spike_days_job, checks.PRICE_SPIKE_DAYS_SQL),
    "ticket_volume_drop_days": (checks.ticket_volume_drop_days_job, checks.TICKET_VOLUME_DROP_DAYS_SQL),
    "orphan_link_report": (checks.orphan_link_report_job, checks.ORPHAN_LINK_REPORT_SQL),
    "export_record_counts_daily": (ingest.export_record_counts_daily_job, ingest.EXPORT_RECORD_COUNTS_DAILY_SQL),
    "booking_lead_time_monthly": (marts.booking_lead_time_monthly_job, marts.BOOKING_LEAD_TIME_MONTHLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    import os
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert same(got, want), diff(got, want)
