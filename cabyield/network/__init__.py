"""Graph analysis of locations connected by trips. ``trips`` always refers to trips enriched with measure columns.

A single scan aggregates the trips into weighted edges (routes). Iterations then run as joins on those edges
and truncate their lineage with reliable checkpoints, so the trips are never rescanned.
"""
