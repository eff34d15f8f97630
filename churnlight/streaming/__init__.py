"""Structured Streaming jobs built on the batch operators.

Each job stores its checkpoint and output in one folder. When restarted on that folder, it resumes
from the checkpoint with exactly-once semantics. No job uses a watermark, because outcomes and
corrections arrive weeks late and must still be included.
"""
