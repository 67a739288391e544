"""Sync pipelines: compose operators, write changes, and summarise each run."""
