"""Continuous versions of the jobs on Structured Streaming.

Every job reads a streaming DataFrame (a Kafka topic or a folder of arriving
files), keeps its progress in a checkpoint folder and writes each micro-batch
idempotently, so it can be stopped and restarted at any time without losing or
repeating output.
"""
