"""Structured Streaming jobs over file sources.

By default, a job processes all available files and returns its cumulative result. Rerunning it with
the same ``out`` processes only new files. Set ``every`` to keep it running at that trigger interval.
"""

from tableguard.streaming.ingest import stream_ingest, stream_route_requests
from tableguard.streaming.linked import stream_linked_ingest
from tableguard.streaming.notices import stream_audit, stream_historic_incidents
from tableguard.streaming.register import stream_agent_upserts
from tableguard.streaming.totals import (
    stream_agent_scorecard,
    stream_daily_violations,
    stream_incident_mean_grade,
)

__all__ = [
    "stream_agent_scorecard",
    "stream_agent_upserts",
    "stream_audit",
    "stream_daily_violations",
    "stream_historic_incidents",
    "stream_incident_mean_grade",
    "stream_ingest",
    "stream_linked_ingest",
    "stream_route_requests",
]
