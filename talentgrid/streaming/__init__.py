"""Structured Streaming jobs: loads, validations and reports that keep up as data arrives."""
