"""The four earnings marts and the reports built on them.

Trips are first aggregated into additive totals (``totals``). Each mart is derived from those totals
(``definitions``), so results are the same whether they come from a single scan, stored totals or a stream.
"""
