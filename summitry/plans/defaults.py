"""Default parameters of the table-level jobs.

Jobs take ``now``/``today`` as parameters so reruns are reproducible; these are
the values used when a caller gives none.
"""

DEFAULT_RULE = "1.0"
DEFAULT_OTHER_RULE = "2.0"
DEFAULT_NOW = "2026-12-15 00:00:00"
DEFAULT_TODAY = "2026-12-15"
DEFAULT_CACHE_CUTOFF = "2025-01-01 00:00:00"
DEFAULT_TYPES = "fjell,topp"
DEFAULT_FLOORS = (0, 100, 200, 300, 500, 1000)
LOOKUP_BATCH_SIZE = 50
