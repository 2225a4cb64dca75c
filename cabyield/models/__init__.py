"""Statistical models. ``trips`` always refers to trips enriched with measure columns.

Each model is fitted on aggregates from a single scan of the trips, so training on the full history costs
about as much as building a mart. Predictions are plain column expressions over small lookup tables.
"""
