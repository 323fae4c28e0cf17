"""Structured Streaming jobs: continuous staging of landed lines and live yearly gas statistics."""
