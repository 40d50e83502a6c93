"""Typed table readers and writers, and the raw CSV extract reader."""
