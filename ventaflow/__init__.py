"""ventaflow: sales and budget preparation on Spark.

Reads raw sales extracts and a lookup sheet, cleans and enriches them,
spreads unassigned amounts pro rata through fallback levels, splits
distributor purchases across shop types by their sell-out mix, and reports
rows and totals that fail quality checks. Every step is a DataFrame to
DataFrame function, so Catalyst plans the whole chain at once.
"""

__version__ = "0.3.1"

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
