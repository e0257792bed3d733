"""Readers that turn tables, log files and rollup files into typed DataFrames."""
