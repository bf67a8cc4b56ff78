"""tidemark: event-stream analytics on Spark DataFrames.

Call logs, logins, text and message-bus records are processed with the same
functions in batch and, where Spark allows, in Structured Streaming.
"""

__version__ = "0.1.0"
