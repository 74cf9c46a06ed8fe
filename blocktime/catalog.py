"""Registry of all queries that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blocktime.plans.connections import (
    clock_offsets,
    rotations,
    timeline,
    timetable,
    transfers,
    trips,
)
from blocktime.plans.estimates import sampling, sketches
from blocktime.plans.ingest import archive_audit, archive_csv, csv_tables, resends
from blocktime.plans.models import delay_patterns, flight_risks, forecast
from blocktime.plans.network import communities, components, pagerank, routings
from blocktime.plans.punctuality import airports, carriers, correlation, routes
from blocktime.plans.quality import audits, corrections, repairs, restatement, rules
from blocktime.plans.rankings import (
    adhoc,
    end_to_end,
    funnel,
    history,
    published,
    reports,
    robustness,
    top_ten,
)
from blocktime.plans.serving import keyed_load, lookups, republish
from blocktime.streaming import departures, downloads, rankings, records

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        reports.airport_traffic_report,
        reports.carrier_arrival_delay_report,
        reports.weekday_arrival_delay_report,
        published.origin_carrier_serving,
        published.origin_dest_serving,
        published.route_carrier_serving,
        end_to_end.archives_to_all_rankings,
        funnel.ranking_filter_funnel,
        adhoc.ontime_adhoc_sql,
        top_ten.top_ten_airports_by_traffic,
        top_ten.top_ten_carriers_by_arrival_delay,
        top_ten.top_ten_carriers_per_origin,
        top_ten.top_ten_dests_per_origin,
        top_ten.top_ten_carriers_per_route,
        robustness.ranking_correction_impact,
        robustness.credible_carriers_per_route,
        history.carrier_ranking_as_known,
        history.carrier_delay_change_breakdown,
        history.route_advice_backtest,
        archive_csv.archive_ingest,
        archive_csv.archive_ingest_by_header,
        archive_csv.archive_filtered_files,
        archive_csv.archive_ingest_manifest,
        archive_audit.archive_member_inventory,
        archive_audit.archive_record_quarantine,
        archive_audit.archive_header_check,
        archive_audit.archive_value_audit,
        resends.archive_resend_replace,
        resends.archive_record_overlap,
        csv_tables.flight_csv_load,
        csv_tables.flight_csv_quarantine,
        csv_tables.flight_csv_export,
        keyed_load.serving_keyed_upsert,
        republish.serving_republish_changes,
        lookups.serving_lookup_answers,
        lookups.serving_lookup_misses,
        corrections.flight_corrections_merge,
        audits.flight_duplicate_audit,
        restatement.late_records_restatement,
        restatement.delivery_lag_profile,
        rules.flight_rule_quarantine,
        repairs.flight_record_repair,
        audits.flight_column_profile,
        audits.unknown_code_audit,
        audits.carrier_reporting_gaps,
        audits.carrier_volume_shortfalls,
        routes.route_arrival_delay,
        carriers.carrier_monthly_scorecard,
        routes.arrival_delay_cube,
        airports.best_departure_hours,
        carriers.carrier_rank_year_over_year,
        airports.origin_rolling_delay,
        carriers.route_adjusted_carrier_ranking,
        carriers.carrier_delay_percentiles,
        routes.route_delay_outliers,
        carriers.best_carrier_history,
        airports.airport_popularity_fit,
        routes.state_traffic_flows,
        routes.chronically_delayed_services,
        airports.airport_disruption_episodes,
        airports.airport_peak_hour,
        correlation.airport_delay_correlation,
        timeline.flight_timeline_utc,
        timetable.timetable_reconstruction,
        clock_offsets.airport_clock_offsets,
        transfers.hub_missed_connections,
        transfers.through_flight_delay_carryover,
        trips.cancelled_flight_alternatives,
        trips.two_leg_trip_planner,
        rotations.aircraft_rotation_inference,
        pagerank.airport_pagerank,
        components.carrier_network_components,
        routings.fewest_legs_between_airports,
        routings.least_delay_routing,
        routings.same_day_earliest_arrival,
        communities.airport_communities,
        sketches.approx_route_delay_quantiles,
        sketches.approx_distinct_services,
        sketches.approx_busiest_routes,
        sampling.sampled_carrier_delay,
        sampling.carrier_delay_bootstrap,
        delay_patterns.carrier_airport_delay_effects,
        flight_risks.arrival_delay_model,
        flight_risks.late_arrival_risk,
        flight_risks.cancellation_risk,
        delay_patterns.airport_delay_clusters,
        forecast.airport_traffic_forecast,
        downloads.stream_archive_ingest,
        rankings.stream_airport_traffic,
        rankings.stream_delay_reports,
        rankings.stream_serving_top_ten,
        departures.stream_daily_origin_delay,
        records.stream_flight_dedup,
        records.stream_corrected_carrier_delay,
        departures.stream_delay_bursts,
        records.stream_through_leg_matching,
    )
}
