"""Registry of the jobs available from the command line, grouped by subject."""

from __future__ import annotations

import inspect

from lobbyflow.plans import (
    activity,
    averages,
    chat,
    co_play,
    engagement,
    forecasts,
    incidents,
    ingest,
    lateness,
    offline,
    offsets,
    partitions,
    profiles,
    sessions,
    status,
    wire,
    words,
)
from lobbyflow.streaming import averages as average_streams
from lobbyflow.streaming import engagement as engagement_streams
from lobbyflow.streaming import groups, loads, repairs, subjects
from lobbyflow.streaming import players as player_streams
from lobbyflow.streaming import windows as window_streams
from lobbyflow.streaming import words as word_streams

JOBS_BY_SUBJECT = {
    "Engagement rate": (
        engagement_streams.engagement_rate_stream,
        engagement_streams.engagement_rate_from_wire,
        engagement_streams.engagement_rate_live_topic,
        engagement_streams.engagement_rate_kafka,
        engagement_streams.engagement_resume_from_commits,
        engagement_streams.engagement_counters_stream,
        engagement_streams.engagement_lines_readback,
        engagement_streams.engagement_lines_in_order,
        groups.engagement_group_commit_cycle,
        wire.engagement_strict_from_wire,
        engagement.engagement_rate_backfill,
        engagement.engagement_rate_hourly,
        engagement.engagement_rate_distinct_players,
        engagement.online_count_floored,
        engagement.online_count_live_error,
        profiles.engagement_rate_without_bots,
        loads.daily_engagement_upsert,
    ),
    "Offline windows": (
        window_streams.offline_count_stream,
        window_streams.offline_count_from_wire,
        window_streams.event_counts_sliding_stream,
        window_streams.approx_offline_players_stream,
        offline.offline_count_backfill,
        offline.offline_hits_sliding,
        offline.players_without_offline,
        incidents.flapping_episodes,
        incidents.mass_disconnect_incidents,
        incidents.incident_recovery,
    ),
    "Ingest": (
        wire.wire_frames_decode,
        wire.wire_schema_audit,
        wire.wire_schema_rollout,
        subjects.wire_subject_tables,
        ingest.player_events_normalize,
        ingest.record_quarantine,
        repairs.quarantine_repair_replay,
        ingest.strict_ingest_gate,
        ingest.player_history_sample,
        player_streams.player_events_dedup_stream,
    ),
    "Delivery and lateness": (
        offsets.consumer_lag,
        offsets.consumer_lag_hourly,
        offsets.commit_rewinds,
        offsets.offset_gap_audit,
        offsets.duplicate_delivery_audit,
        lateness.late_event_audit,
        lateness.offline_count_late_corrections,
        lateness.watermark_bound_tuning,
        partitions.partition_idle_gaps,
        partitions.partition_watermark_progress,
        partitions.arrival_delay_percentiles,
        partitions.server_switch_counts,
    ),
    "Status and sessions": (
        player_streams.player_state_upsert,
        player_streams.player_visits_stream,
        player_streams.reconnects_stream,
        player_streams.stale_online_alerts_stream,
        status.player_status_history,
        status.status_sequence_violations,
        sessions.player_sessions,
        sessions.session_activity_attribution,
        sessions.daily_peak_concurrency,
        sessions.hourly_play_time,
        sessions.top_players_by_play_time,
        sessions.approx_session_percentiles,
    ),
    "Activity and models": (
        activity.active_players_daily,
        activity.registration_retention,
        activity.registration_funnel,
        activity.weekly_growth_accounting,
        activity.player_day_streaks,
        activity.activity_by_weekday_and_hour,
        loads.approx_active_players,
        loads.approx_day_overlap,
        co_play.co_play_groups,
        co_play.co_play_influence,
        forecasts.engagement_projection,
        forecasts.login_forecast,
        forecasts.churn_prediction,
        profiles.player_segments,
        profiles.bot_account_scores,
    ),
    "Words in files": (
        words.word_count_files,
        words.word_count_folder,
        words.text_file_stats,
        words.word_count_by_language,
        words.word_frequency_ranks,
        words.word_file_index,
        words.word_pair_counts,
        loads.word_count_latest_files,
    ),
    "Chat lines": (
        word_streams.word_window_count_stream,
        word_streams.word_window_count_live,
        word_streams.word_window_count_wall_clock,
        word_streams.line_echo_stream,
        word_streams.line_echo_console,
        word_streams.top_words_per_window_stream,
        word_streams.word_count_running_stream,
        word_streams.approx_heavy_words_stream,
        chat.word_window_count_backfill,
        chat.trending_words,
        chat.vocabulary_growth,
        chat.chat_flood_windows,
        chat.lines_per_online_player,
        chat.words_after_disconnects,
    ),
    "Keyed averages": (
        average_streams.pair_average_stream,
        average_streams.moving_average_stream,
        averages.pair_average_inline,
        averages.block_average_batch,
        averages.running_average_per_key,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}


def jobs_with_parameters(*param_names: str) -> list[str]:
    """Return the names of the jobs that accept all the given parameters."""
    return [
        name
        for name, job in JOBS.items()
        if set(param_names) <= inspect.signature(job).parameters.keys()
    ]
