"""Structured Streaming jobs over the probe feed."""

from groveprep.streaming.probe_feed import bins_of, read_bins, read_feed_stream, start_bins, start_curation

__all__ = ["bins_of", "read_bins", "read_feed_stream", "start_bins", "start_curation"]
