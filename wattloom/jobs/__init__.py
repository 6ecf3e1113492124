"""Batch jobs. Each takes a SparkSession and paths, publishes its output atomically, and is safe to rerun."""
