"""Ball-by-ball cricket analytics on Spark.

The package turns raw match and ball feeds into clean tables, player and
match reports, a player-match feature table for fantasy-points models, MLlib
models trained on it, and commentary records extracted from saved HTML pages.
Every operator is a function from DataFrames to a DataFrame, so operators
compose with ``DataFrame.transform`` and stay one lazy plan for Catalyst.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "models"]
