"""Batch jobs: each takes (spark, root) where root is the folder holding the tables."""
