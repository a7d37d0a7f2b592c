"""Structured Streaming jobs that ingest files from an inbox folder.

Claims can arrive months late and must still be counted, so jobs that process their content use no
watermark. Jobs that monitor deliveries use event time. Every job can be stopped and restarted from
its state folder without losing or duplicating rows.
"""
