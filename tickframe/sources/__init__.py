"""Readers of the landed inputs, the provider fan-out, storage helpers and sinks."""
