"""rentlens: rental-investment scoring and reporting on Spark.

The package turns raw property listings, risk-service replies and interest-rate
pages into typed tables, scores every listing as a rental investment, loads the
results idempotently into a star schema and reports on them, in batch or
incrementally from a message stream.

Layout:
  functions/  Column -> Column builders (finance, rates, risks, identifiers, HTML)
  operators/  DataFrame -> DataFrame transforms (quality gate, joins, loads, reports)
  sources/    reading and writing tables, JSON Lines, staged batches, message logs
  plans/      whole jobs over a folder of tables, one per reported query
  streaming/  Structured Streaming jobs over the message topics and the listing feed
"""

from rentlens.params import QualityRules, RateRules, ScoringParams

__all__ = ["QualityRules", "RateRules", "ScoringParams"]
