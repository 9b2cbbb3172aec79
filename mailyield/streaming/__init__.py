"""Incremental and streaming maintenance of the reports."""
