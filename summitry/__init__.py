"""summitry: a Spark-native peak catalogue built from a national place-name register.

The package turns GML extracts of the register into per-run place snapshots,
enriches them with terrain heights through a persistent cache, applies
versioned admission rules and merges each snapshot into a soft-deleting peak
catalogue. Audits, run reports and catalogue/logbook queries sit on top.

Layout:
  sources/    reading tables, GML members and zip archives
  functions/  column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs over a folder of tables, one function per query
  streaming/  Structured Streaming variants of staging, caching and stats
"""

__version__ = "0.1.0"
