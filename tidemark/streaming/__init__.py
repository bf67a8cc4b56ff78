"""Structured Streaming jobs: running counts, sinks, stateful operators and timers."""
