"""Readers for the event logs and writers for the job outputs."""
