"""Hotel-stay analytics on Spark: stays, per-hotel stay preferences, seeds and running totals.

Bookings are joined to daily hotel weather; stays on a warm check-in day are classified by
length; per-hotel counters start from a historical baseline and are updated as new bookings
arrive, in batch or with Structured Streaming.  See the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
