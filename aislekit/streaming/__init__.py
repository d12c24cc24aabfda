"""Structured Streaming jobs: continuous ingest, cleaning and running counts.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the previous run stopped and exactly-once sinks neither lose nor
repeat rows.
"""
