"""Reusable DataFrame operators of the keyed-event model."""

from topicflow.operators.changelog import changelog_snapshot, latest_per_key, version_history
from topicflow.operators.fold import top_k_updates
from topicflow.operators.joins import asof_latest, checked_broadcast, interval_join
from topicflow.operators.scan import ScanAgg, running_scan
from topicflow.operators.windows import mark_late, window_counts, window_start

__all__ = [
    "ScanAgg",
    "asof_latest",
    "changelog_snapshot",
    "checked_broadcast",
    "interval_join",
    "latest_per_key",
    "mark_late",
    "running_scan",
    "top_k_updates",
    "version_history",
    "window_counts",
    "window_start",
]
