"""Structured Streaming jobs over the message topics and the listing feed.

Sources are Kafka (``readStream.format("kafka")``) or, where no broker is
reachable, a file-based topic log with Kafka's columns. Every query keeps its
position in a checkpoint, so a stopped job resumes without loss or repeats.
"""
