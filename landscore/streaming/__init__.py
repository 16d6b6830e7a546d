"""Structured Streaming versions of the parcel and tile jobs."""
