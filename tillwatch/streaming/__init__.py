"""Structured Streaming jobs for the online pipeline, from payment ingestion to fraud flagging.

Each job stores its checkpoint alongside its tables in ``output_dir``. When restarted with the same
directory, it resumes without losing or duplicating rows. No job sets an event-time watermark,
because messages arrive days out of order and late data must still be processed.
"""
