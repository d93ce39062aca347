"""Whole jobs and folder-level entry points that wire sources, operators and sinks."""
