"""Readers and writers at the edges of the pipeline: Parquet, CSV and keyed warehouse targets."""
