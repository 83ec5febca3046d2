"""Map each query that can be expressed in SQL to its reference SQL statement."""

from galeworks.alerts import queries as alerts
from galeworks.alerts import sql as alerts_sql
from galeworks.changes import queries as changes
from galeworks.changes import sql as changes_sql
from galeworks.ingest import queries as ingest
from galeworks.ingest import sql as ingest_sql
from galeworks.monitoring import queries as monitoring
from galeworks.monitoring import sql as monitoring_sql
from galeworks.observations import queries as observations
from galeworks.observations import sql as observations_sql
from galeworks.plans import queries as plans
from galeworks.plans import sql as plans_sql
from galeworks.streaming import queries as streaming
from galeworks.streaming import sql as streaming_sql

REFERENCE_SQL = {
    alerts.alert_area_counts: alerts_sql.AREA_COUNTS,
    alerts.alert_detection_lag: alerts_sql.DETECTION_LAGS,
    alerts.alert_lifecycles: alerts_sql.LIFECYCLES,
    alerts.alert_rejects: alerts_sql.REJECTED_ALERTS,
    alerts.alert_table_preview: alerts_sql.FIRST_ALERTS,
    alerts.alerts_enrich: alerts_sql.ENRICHED_ALERTS,
    alerts.alerts_in_force_timeline: alerts_sql.IN_FORCE_TIMELINE,
    alerts.alerts_wall_clock: alerts_sql.WALL_CLOCK_ALERTS,
    alerts.city_status_board: alerts_sql.STATUS_BOARD,
    alerts.conditions_during_alerts: alerts_sql.CONDITIONS_DURING_ALERTS,
    alerts.daily_alert_summary: alerts_sql.DAILY_SUMMARY,
    alerts.hidden_downgrades: alerts_sql.MASKED_DOWNGRADES,
    alerts.hours_under_alert: alerts_sql.TIME_UNDER_ALERT,
    alerts.reading_before_alert: alerts_sql.READINGS_BEFORE_ALERTS,
    alerts.storm_systems: alerts_sql.WEATHER_SYSTEMS,
    alerts.unwarned_gusts: alerts_sql.GUSTS_WITHOUT_WARNING,
    changes.alert_table_as_of: changes_sql.TABLE_AS_OF,
    changes.alert_versions: changes_sql.VERSION_HISTORY,
    changes.binlog_continuity_audit: changes_sql.CONTINUITY_PROBLEMS,
    changes.changed_column_counts: changes_sql.UPDATE_CAUSES,
    changes.changelog_compact: changes_sql.COMPACTED_CHANGELOG,
    changes.changelog_read: changes_sql.CHANGELOG_IMAGES,
    changes.changelog_rejoin_updates: changes_sql.REJOINED_CHANGES,
    changes.changes_from_upserts: changes_sql.UPSERT_CHANGES,
    changes.snapshot_diff: changes_sql.VERSION_DIFFERENCES,
    ingest.alert_counts_per_poll: ingest_sql.ALERTS_PER_POLL,
    ingest.alerts_decode: ingest_sql.DECODED_ALERTS,
    ingest.nearest_station: ingest_sql.NEAREST_STATIONS,
    ingest.observations_decode: ingest_sql.DECODED_OBSERVATIONS,
    ingest.poll_requests: ingest_sql.CYCLE_REQUESTS,
    ingest.station_coverage: ingest_sql.COVERAGE_COUNTS,
    ingest.station_map: ingest_sql.CITY_STATIONS,
    monitoring.api_health: monitoring_sql.SERVICE_HEALTH,
    monitoring.late_alerts: monitoring_sql.LATE_ALERTS,
    monitoring.message_quarantine: monitoring_sql.UNREADABLE_MESSAGES,
    monitoring.station_outages: monitoring_sql.OUTAGES,
    monitoring.station_quality: monitoring_sql.STATION_QUALITY,
    monitoring.stuck_sensors: monitoring_sql.STUCK_THERMOMETERS,
    monitoring.temperature_screening_job: monitoring_sql.SCREENED_TEMPERATURES,
    monitoring.topic_health: monitoring_sql.PARTITION_HEALTH,
    observations.averages_gap_fill_job: observations_sql.COMPLETED_AVERAGES,
    observations.city_averages: observations_sql.CITY_MEANS,
    observations.daily_averages_by_reading_time: observations_sql.DAILY_READING_MEANS,
    observations.daily_city_extremes: observations_sql.DAILY_EXTREMES,
    observations.daily_wind_vectors: observations_sql.DAILY_WINDS,
    observations.hourly_averages: observations_sql.HOURLY_MEANS,
    observations.hourly_temperature_series: observations_sql.HOURLY_TEMPERATURES,
    observations.latest_observation: observations_sql.NEWEST_READINGS,
    observations.present_weather_counts: observations_sql.WEATHER_CODE_COUNTS,
    observations.rolling_averages: observations_sql.TRAILING_MEANS,
    observations.table_preview: observations_sql.FIRST_AVERAGES,
    observations.temperature_anomalies: observations_sql.ANOMALIES,
    observations.warmest_and_coldest_cities: observations_sql.DAILY_RANKINGS,
    plans.alert_ingest_job: plans_sql.ALERT_MESSAGES,
    plans.alerts_backfill: plans_sql.BACKFILLED_ALERTS,
    plans.averages_backfill: plans_sql.BACKFILLED_AVERAGES,
    plans.expired_alerts_sweep: plans_sql.SWEEP_ACTIONS,
    plans.full_stack_job: plans_sql.OUTPUT_COUNTS,
    plans.observation_ingest_job: plans_sql.OBSERVATION_MESSAGES,
    plans.polled_table_changelog_job: plans_sql.POLLED_TABLE_CHANGES,
    plans.responses_to_alerts_job: plans_sql.FRESH_ALERT_TABLE,
    plans.responses_to_averages_job: plans_sql.FRESH_AVERAGES_TABLE,
    streaming.alerts_job: streaming_sql.ALERT_TABLE,
    streaming.alerts_takeover_job: streaming_sql.WALL_CLOCK_ALERT_TABLE,
    streaming.alerts_to_changelog_job: streaming_sql.ALERT_TABLE_CHANGES,
    streaming.changelog_job: streaming_sql.PUBLISHED_LOG,
    streaming.daily_averages_job: streaming_sql.AVERAGES_TABLE,
    streaming.stream_alert_episodes: streaming_sql.EPISODES,
    streaming.stream_alert_escalations: streaming_sql.ESCALATIONS,
    streaming.stream_alert_minute_counts: streaming_sql.MINUTE_COUNTS,
    streaming.stream_alert_readings: streaming_sql.ALERT_OBSERVATION_PAIRS,
    streaming.stream_alert_replica: streaming_sql.REPLICA,
    streaming.stream_city_alerts: streaming_sql.CITY_ALERTS,
    streaming.stream_current_conditions: streaming_sql.CURRENT_CONDITIONS,
    streaming.stream_minute_averages: streaming_sql.MINUTE_MEANS,
    streaming.stream_severity_totals: streaming_sql.SEVERITY_TOTALS,
    streaming.stream_sliding_averages: streaming_sql.SLIDING_MEANS,
    streaming.stream_unique_readings: streaming_sql.DISTINCT_OBSERVATIONS,
}
