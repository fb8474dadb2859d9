"""Batch and streaming sources of log lines and datasets."""
