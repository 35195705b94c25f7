"""Operators: banding, scoring, segmentation, reports, summaries and lookups."""
