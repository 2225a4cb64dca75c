"""Sketching, sampling and bootstrap estimates with known error. ``trips`` must include the measure columns."""
