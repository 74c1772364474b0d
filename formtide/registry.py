"""Registry of all jobs and stream definitions, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from formtide.learning import forecast, request_scores, segments, suggestion
from formtide.plans import (
    automation,
    backlog,
    data_quality,
    delivery,
    estimates,
    intake,
    interactions,
    journeys,
    leads,
    localization,
    maintenance,
    preferences,
    releases,
    retention,
    revisions,
    services,
    sheets,
    validation,
)
from formtide.streaming import current_state, event_time, in_order, landing
from formtide.streaming.jobs import Stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        intake.request_intake,
        intake.entry_intake,
        intake.posted_payload_intake,
        intake.request_store_incremental,
        validation.accepted_by_language_service,
        validation.sanitized_requests,
        validation.request_gate,
        validation.field_verdicts,
        validation.field_check_results,
        validation.release_rule_gate,
        validation.rule_backtest,
        validation.validation_layer_disagreement,
        validation.daily_violation_rates,
        validation.rule_relaxation_impact,
        validation.rejection_recovery,
        data_quality.field_profile,
        data_quality.entry_schema_drift,
        data_quality.log_delivery_audit,
        data_quality.email_domain_typos,
        delivery.response_outcomes,
        delivery.submission_outcome_messages,
        delivery.delivery_health_daily,
        delivery.server_error_ranking,
        delivery.delivery_outages,
        delivery.manual_retry_chains,
        delivery.peak_requests_in_flight,
        localization.catalog_publish,
        localization.option_labels,
        localization.page_localization,
        localization.catalog_coverage,
        localization.catalog_release_diff,
        localization.mislabeled_service_requests,
        localization.unsupported_language_impact,
        services.service_dimension,
        services.service_domain_split,
        services.service_demand_cube,
        services.service_demand_trend,
        preferences.language_preference_upsert,
        preferences.language_at_load,
        preferences.preference_history,
        preferences.stored_language_drift,
        interactions.first_sightings,
        interactions.scroll_flags,
        interactions.drag_positions,
        interactions.drag_episode_summary,
        interactions.submit_admission,
        interactions.send_lock_durations,
        interactions.item_dwell_time,
        interactions.scroll_depth_reach,
        interactions.field_validation_replay,
        interactions.field_error_spells,
        interactions.hidden_error_messages,
        interactions.form_abandonment,
        interactions.page_load_summary,
        journeys.quote_funnel,
        journeys.visit_sessions,
        journeys.card_exposure_conversion,
        journeys.navigation_transitions,
        journeys.retention_cohorts,
        journeys.referrer_attribution,
        journeys.channel_removal_effect,
        leads.lead_table_merge,
        leads.duplicate_requests,
        leads.request_throttle,
        leads.lead_identity_clusters,
        leads.fuzzy_lead_matching,
        automation.automated_visitor_detection,
        retention.personal_data_purge,
        maintenance.event_store_compaction,
        backlog.lead_review_backlog,
        revisions.lead_report_revisions,
        sheets.request_sheet_export,
        releases.release_conversion_lift,
        estimates.approx_active_users,
        estimates.approx_arrival_delay_quantiles,
        estimates.approx_heavy_users,
        estimates.approx_item_audience_overlap,
        request_scores.spam_request_scores,
        request_scores.lead_win_scores,
        suggestion.service_suggestion,
        forecast.service_demand_forecast,
        segments.visitor_segments,
        landing.stream_request_intake,
        landing.stream_event_archive,
        current_state.stream_latest_preference,
        current_state.stream_first_sightings,
        current_state.stream_field_error_state,
        current_state.stream_entry_assembly,
        in_order.stream_scroll_flags,
        in_order.stream_submit_admission,
        event_time.stream_delivery_matching,
        event_time.stream_outcome_alerts,
        event_time.stream_visit_sessions,
    )
}

STREAMS: dict[str, Stream] = {
    stream.name: stream
    for stream in (
        landing.REQUEST_INTAKE,
        landing.EVENT_ARCHIVE,
        current_state.LATEST_PREFERENCE,
        current_state.FIRST_SIGHTINGS,
        current_state.FIELD_ERROR_STATE,
        current_state.ENTRY_ASSEMBLY,
        in_order.SCROLL_FLAGS,
        in_order.SUBMIT_ADMISSION,
        event_time.DELIVERY_MATCHING,
        event_time.OUTCOME_ALERTS,
        event_time.VISIT_SESSIONS,
    )
}
