"""Utilities for reading input tables and writing results to storage shared by all executors."""
