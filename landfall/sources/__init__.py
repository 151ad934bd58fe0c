"""Readers for landing feeds and writers for the engine's outputs."""
