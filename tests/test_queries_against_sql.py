"""Compare every SQL-expressible query with its reference SQL on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_table, run_sql
from tripmart.estimates import queries as estimates
from tripmart.marts import queries as marts
from tripmart.models import queries as models
from tripmart.patterns import queries as patterns
from tripmart.plans import queries as plans
from tripmart.quality import queries as quality
from tripmart.sql_text import load_sql
from tripmart.staging import queries as staging
from tripmart.star import queries as star
from tripmart.streaming import queries as streaming

QUERIES_WITH_REFERENCE_SQL = [
    staging.staged_trips,
    staging.parse_text_trips,
    staging.union_drifted_months,
    staging.reissue_changes,
    star.star_join,
    quality.raw_quality_gate,
    quality.raw_quality_report,
    quality.raw_schema_report,
    quality.raw_column_profile,
    quality.measure_drift_by_month,
    quality.raw_day_gaps,
    quality.late_arrival_profile,
    quality.unlisted_codes,
    quality.vendor_rejection_rates,
    quality.rule_change_impact,
    quality.duplicate_trip_audit,
    quality.layer_reconciliation,
    quality.clock_change_audit,
    quality.reversed_trips,
    quality.charge_total_audit,
    quality.curated_integrity_gate,
    quality.orphan_keys,
    quality.foreign_key_usage,
    quality.fact_key_and_volume_checks,
    quality.repeated_trip_ids,
    quality.fact_rule_violations,
    plans.land_raw_months,
    plans.stage_trips,
    plans.stage_trips_compact,
    plans.rebuild_staging_table,
    plans.quarantine_rejected_trips,
    plans.refile_stray_trips,
    plans.build_fact_trips,
    plans.build_fact_sequenced,
    plans.build_star,
    plans.build_star_range,
    plans.dim_date_range,
    plans.dim_location_from_csv,
    plans.register_star_catalog,
    plans.run_year_load,
    plans.run_monthly_load,
    plans.reload_reissued_months,
    plans.merge_reissued_trips,
    plans.restore_months_as_of,
    plans.repair_stored_facts,
    plans.dim_time_from_monday,
    plans.migrate_weekday_keys,
    plans.zone_dimension_history,
    marts.mart_trip_volume,
    marts.refresh_volume_mart,
    marts.mart_fares,
    marts.mart_zone_flows,
    marts.daily_volume_trend,
    marts.time_slot_demand,
    marts.borough_monthly_growth,
    marts.revenue_subtotals,
    marts.payment_mix_by_month,
    marts.tip_rate_distribution,
    marts.fare_by_distance,
    marts.route_fare_outliers,
    marts.borough_flow_matrix,
    marts.zone_net_flow,
    marts.zone_demand_ranking,
    marts.route_travel_times,
    marts.zone_demand_spikes,
    patterns.peak_concurrent_trips,
    patterns.next_pickup_wait,
    patterns.shareable_trips,
    patterns.near_duplicate_trip_groups,
    estimates.approx_frequent_routes,
    models.meter_tariff_fit,
    streaming.stream_raw_quality,
    streaming.stream_stage_trips,
    streaming.stream_reissued_months,
    streaming.stream_zone_hourly_demand,
    streaming.stream_borough_sliding_takings,
    streaming.stream_zone_busy_spells,
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries in a thread pool, since one small job leaves most cores idle."""

    def run_query(query):
        return query(spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(load_sql(query.__name__), data_dir)
    assert_same_table(results[query].result(), expected)
