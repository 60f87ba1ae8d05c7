"""Registry of built-in queries by name. Each takes a SparkSession and the input data directory."""

from aftercast.plans.ingest.audits import (
    capture_gaps,
    kma_issue_slot_audit,
    landing_name_catalog,
    nws_misfiled_payloads,
    short_payload_screen,
)
from aftercast.plans.ingest.capture import metno_changed_capture
from aftercast.plans.ingest.drift import payload_schema_drift
from aftercast.plans.ingest.ledger import (
    landing_batch_report,
    landing_fault_diagnosis,
    landing_file_routing,
)
from aftercast.plans.ingest.loading import (
    kma_forecast_load,
    kma_lost_item_replay,
    kma_observation_load,
    metno_forecast_load,
    nws_forecast_load,
    owm_response_load,
)
from aftercast.plans.models.blending import (
    blended_temperature_forecast,
    service_blend_weights,
)
from aftercast.plans.models.calibration import (
    calibrated_rain_forecast,
    rain_probability_calibration,
)
from aftercast.plans.models.temperature import (
    large_miss_risk,
    running_bias_correction,
    temperature_correction_model,
)
from aftercast.plans.models.zones import service_zone_effects, zone_error_clusters
from aftercast.plans.raw.history import nws_issue_freshness, owm_alert_history
from aftercast.plans.raw.layout import kma_raw_compaction, kma_target_range_read
from aftercast.plans.runs.cycle import incremental_load_cycle, load_cycle_run
from aftercast.plans.runs.providers import (
    kma_landing_to_quality,
    owm_landing_to_quality,
    raw_to_quality,
)
from aftercast.plans.runs.screening import screened_observations_to_quality
from aftercast.plans.scores.comparison import (
    ensemble_crps,
    service_head_to_head,
    skill_vs_persistence,
)
from aftercast.plans.scores.geography import (
    miss_regions,
    quality_by_city,
    quality_geo_rollup,
    zone_leaderboard,
)
from aftercast.plans.scores.measures import (
    condition_confusion,
    error_metrics_by_measure,
    wind_vector_error,
)
from aftercast.plans.scores.monitoring import (
    error_quantiles,
    mae_bootstrap,
    quality_rolling_week,
    trusted_lead_horizon,
    worst_misses,
)
from aftercast.plans.scores.rain import (
    rain_brier,
    rain_contingency,
    rain_reliability,
    rain_roc_area,
    rain_spell_warnings,
)
from aftercast.plans.scores.scorecard import custom_metric_scorecard
from aftercast.plans.verification.ground_truth import (
    observation_latency,
    station_buddy_check,
    stuck_thermometers,
    zone_hourly_mean,
)
from aftercast.plans.verification.issues import (
    coverage_distinct,
    day_ahead_as_of,
    forecast_revisions,
)
from aftercast.plans.verification.pairs import forecast_obs_pairs, verification_coverage
from aftercast.plans.verification.points import (
    daily_extremes,
    nearest_station_verification,
)
from aftercast.streaming.forecasts import stream_daily_quality, stream_latest_forecast
from aftercast.streaming.ingest import (
    stream_kma_wide,
    stream_landing_ingest,
    stream_metno_versions,
)
from aftercast.streaming.observations import stream_station_uptime, stream_zone_means

QUERIES = {
    query.__name__: query
    for query in (
        landing_name_catalog,
        capture_gaps,
        short_payload_screen,
        kma_issue_slot_audit,
        nws_misfiled_payloads,
        metno_changed_capture,
        payload_schema_drift,
        landing_file_routing,
        landing_batch_report,
        landing_fault_diagnosis,
        kma_forecast_load,
        nws_forecast_load,
        owm_response_load,
        metno_forecast_load,
        kma_observation_load,
        kma_lost_item_replay,
        owm_alert_history,
        nws_issue_freshness,
        kma_raw_compaction,
        kma_target_range_read,
        zone_hourly_mean,
        station_buddy_check,
        stuck_thermometers,
        observation_latency,
        day_ahead_as_of,
        forecast_revisions,
        coverage_distinct,
        forecast_obs_pairs,
        verification_coverage,
        nearest_station_verification,
        daily_extremes,
        skill_vs_persistence,
        service_head_to_head,
        ensemble_crps,
        quality_geo_rollup,
        quality_by_city,
        zone_leaderboard,
        miss_regions,
        error_metrics_by_measure,
        wind_vector_error,
        condition_confusion,
        quality_rolling_week,
        trusted_lead_horizon,
        worst_misses,
        error_quantiles,
        mae_bootstrap,
        rain_brier,
        rain_reliability,
        rain_roc_area,
        rain_contingency,
        rain_spell_warnings,
        custom_metric_scorecard,
        service_blend_weights,
        blended_temperature_forecast,
        rain_probability_calibration,
        calibrated_rain_forecast,
        temperature_correction_model,
        large_miss_risk,
        running_bias_correction,
        service_zone_effects,
        zone_error_clusters,
        owm_landing_to_quality,
        kma_landing_to_quality,
        raw_to_quality,
        screened_observations_to_quality,
        load_cycle_run,
        incremental_load_cycle,
        stream_latest_forecast,
        stream_daily_quality,
        stream_landing_ingest,
        stream_kma_wide,
        stream_metno_versions,
        stream_zone_means,
        stream_station_uptime,
    )
}
