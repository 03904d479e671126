"""Structured Streaming jobs over the two event topics.

Every job reads the topics as a stream (Kafka in production; a folder of
Parquet record files where no broker is reachable), keeps its progress in
a checkpoint under the shared folder, and runs with ``availableNow`` by
default: it processes the backlog seen at its start and stops by itself.
Sinks are idempotent per micro-batch, so a batch replayed after a failure
changes nothing.
"""
