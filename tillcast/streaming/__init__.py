"""Structured Streaming jobs: landing sales records, daily totals, running error, replayed backtests."""
