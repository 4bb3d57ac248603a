"""Registry of CLI commands: jobs, and named queries over a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from playtally import models, plans, streaming
from playtally.models import churn, embeddings, recommender, segments, skips
from playtally.plans import (
    day_close,
    deliveries,
    events,
    expiry,
    incremental,
    lake,
    listen_charts,
    rankings,
    reach,
    repairs,
    serving,
    songs,
    sql_requests,
    stream_log,
    trending,
    uploads,
)
from playtally.sinks import tables
from playtally.streaming import (
    consumer,
    dashboard,
    dedup,
    delivery_lag,
    event_path,
    feed,
    heavy_hitters,
    producer,
    sessions,
    standings,
    totals,
    trends,
)

JOBS: dict[str, Callable] = {
    # Batch layer
    "rank-listens": rankings.rank_listens,
    "merge-history": incremental.merge_history,
    "merge-export": incremental.merge_export,
    "load-uploads": uploads.load_uploads,
    "daily-charts": listen_charts.publish_daily_charts,
    "refresh-charts": listen_charts.refresh_daily_charts,
    "summarize-exports": reach.summarize_exports,
    "update-catalog": songs.update_catalog,
    # Speed layer
    "produce": producer.start_producer,
    "consume": consumer.start_consumer,
    "consume-and-close": day_close.start_closing_consumer,
    "event-path": event_path.start_event_path,
    "json-intake": event_path.start_json_intake,
    "trend-table": trends.start_trend_table,
    "sliding-trends": trends.start_sliding_trends,
    "feed": feed.start_feed,
    "artist-totals": totals.start_artist_totals,
    "metric-history": totals.start_metric_history,
    "live-tracks": totals.start_live_tracks,
    "drop-retries": dedup.start_dedup,
    "delivery-lag": delivery_lag.start_delivery_lag,
    "standings": standings.start_standings,
    "sessions": sessions.start_sessions,
    "heavy-songs": heavy_hitters.start_heavy_songs,
    # Event store and archive maintenance
    "quarantine": deliveries.quarantine_deliveries,
    "replay-quarantine": repairs.replay_quarantine,
    "backfill": deliveries.backfill,
    "close-days": day_close.close_days,
    "expire-events": expiry.expire_events,
    "list-superseded": tables.list_superseded,
    "load-store": lake.load_store,
    "clean-store": events.clean_store,
    "export-store": lake.export_store,
    "merge-lake": lake.merge_lake,
    "compact-lake": lake.compact_lake,
    "lake-report": lake.report_days,
    # Serving layer
    "top": rankings.stored_top,
    "trending": trending.trending_in_store,
    "latest": stream_log.replay_latest,
    "snapshot": serving.write_snapshot,
    "keep-snapshot": serving.start_snapshots,
    "dashboard": dashboard.start_dashboard,
    "top-artists": sql_requests.serve_top_artists,
    "sql": sql_requests.ask,
    "lake-sql": sql_requests.ask_lake,
    # Models
    "train-recommender": recommender.run_recommender,
    "recommend": recommender.apply_recommender,
    "segment": segments.run_segmentation,
    "train-skips": skips.run_skip_model,
    "predict-skips": skips.apply_skip_model,
    "train-churn": churn.run_churn_model,
    "predict-churn": churn.apply_churn_model,
    "embed-songs": embeddings.run_embeddings,
}


def named_queries() -> dict[str, Callable]:
    """Discover the library's public functions that take `(spark, data_dir)`, keyed by name."""
    queries = {}
    for package in (plans, streaming, models):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(info.name), _is_named_query
            )
            queries.update(
                {
                    name: query
                    for name, query in members
                    if query.__module__ == info.name
                }
            )
    return dict(sorted(queries.items()))


def _is_named_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
