"""Scans of the campaign tables and exports, and the report table sinks."""
