"""factorlab: latent-factor learning for large, sparse user x repository feedback on Spark.

The package turns raw feedback (text exports or a typed event log) into a sparse interaction
matrix, learns user factors W and repository factors H by blocked parallel stochastic gradient
descent (one Spark job per stratum of non-conflicting blocks), scores and recommends with plain
joins, and compares the result with Spark's own alternating least squares.

Layout:

* ``sources``   - readers and validators for text lines, the event log, saved factors, run logs
* ``functions`` - column expressions: dot products, half-precision rounding, seeded uniforms
* ``operators`` - relational building blocks: profiles, blocking, strata, factors, evaluation
* ``plans``     - whole jobs: training loops, holdout runs, ALS comparison, recommendation
* ``streaming`` - Structured Streaming ingestion and scoring with exactly-once upserts
* ``sinks``     - table and text writers that round-trip exactly
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]
