"""Lightweight models trained on the silver table. All are deterministic, so reruns produce the same results."""
