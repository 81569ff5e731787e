"""Structured Streaming jobs: continuous bronze loads, silver upkeep, windowed counts and gold.

Every job reads a topic as a stream (Kafka, or a folder of envelope files) and
records its progress in a checkpoint folder, so a stopped job resumes where it
left off. Jobs that need more than appending write each micro-batch to its own
folder named by batch id; a replayed batch overwrites the same folder, which
makes the output exactly-once across restarts.
"""
