"""Schemas, readers, the raw trip-line parser, sinks and atomic publishing."""
