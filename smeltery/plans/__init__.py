"""Batch jobs that orchestrate sources, layers and checks. Each job publishes its tables atomically."""
