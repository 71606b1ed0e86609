"""Batch jobs that compose operators with restart-safe writes."""
