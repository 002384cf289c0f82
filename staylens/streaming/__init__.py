"""Structured Streaming forms of the preference job: running totals, an append-mode fold, bookings that
wait for their weather, totals that correct themselves, and weeks published once they close."""

from staylens.streaming.awaiting import awaited_preferences
from staylens.streaming.restating import restated_preferences, version_changes
from staylens.streaming.running import append_fold_preferences, running_preferences, start_update_stream
from staylens.streaming.weekly import late_bookings, weekly_preferences

__all__ = ["append_fold_preferences", "awaited_preferences", "late_bookings", "restated_preferences", "running_preferences",
           "start_update_stream", "version_changes", "weekly_preferences"]
