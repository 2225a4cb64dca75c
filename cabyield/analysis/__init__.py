"""Analyses that extend the marts. ``trips`` always means trips enriched with measures (``operators.enrichment``).

Most analyses first aggregate trips to a grain such as location and hour. Zone lookups, windows and rankings
then run on those aggregates, whose size is bounded by locations and time periods rather than trip volume.
"""
