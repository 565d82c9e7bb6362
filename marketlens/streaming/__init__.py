"""Structured Streaming jobs that keep the event table and traffic reports current."""
