"""Panel analytics for a course-registration lottery history, built on Spark.

The library turns raw scraped cutoff-weight rows, enrollment sheets, result pages and
availability probes into typed panel tables, leakage-safe history features, exploratory
aggregates, model training and scoring inputs, and evaluation breakdowns. Every operator
takes and returns a Spark DataFrame and is expressed with built-in Spark SQL functions.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
