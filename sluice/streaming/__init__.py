"""Structured Streaming jobs over files as they land.

Each job reads a landing folder with the file stream source, so every file
that lands is processed exactly once, and keeps its progress in a checkpoint
folder.  Jobs are run with ``trigger(availableNow=True)``: a run processes
everything that has landed and stops, and the next run resumes where the
checkpoint says, which makes a stopped or failed run safe to repeat.
"""

from sluice.streaming.jobs import (
    DailyCountsStream,
    FileLedgerStream,
    Scd2BatchStream,
    SpecStream,
    ViolationCountsStream,
)

__all__ = [
    "DailyCountsStream",
    "FileLedgerStream",
    "Scd2BatchStream",
    "SpecStream",
    "ViolationCountsStream",
]
