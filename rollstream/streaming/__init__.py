"""Structured Streaming pieces: per-record keyed state, changelogs and runners."""

from rollstream.streaming.changelog import (
    changelog_writer,
    latest_per_key,
    publish_changelog,
    read_changelog,
    start_quarantine,
)
from rollstream.streaming.running import publish_running
from rollstream.streaming.runner import run_until_caught_up

__all__ = [
    "changelog_writer",
    "latest_per_key",
    "publish_changelog",
    "read_changelog",
    "publish_running",
    "run_until_caught_up",
    "start_quarantine",
]
