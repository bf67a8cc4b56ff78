"""Readers: stored tables, landed text and CSV files, message-bus records and a replayable source."""
