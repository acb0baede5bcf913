"""Structured Streaming jobs: continuous loads, running totals and log cleaning."""
