"""Readers and writers for text files, count files and Parquet tables."""
