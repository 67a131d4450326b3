"""Structured Streaming jobs that keep merged tables current as feeds and export lines arrive."""

from cytocohort.streaming.feeds import CountFeedStream, SubjectUpdateStream
from cytocohort.streaming.lines import LineStream

__all__ = ["CountFeedStream", "SubjectUpdateStream", "LineStream"]
