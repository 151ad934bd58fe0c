"""landfall: clean, validate and summarize user-event feeds with Spark.

The package turns raw landing feeds (JSON Lines and CSV exports) into clean,
deduplicated, validated event tables and per-user and per-period totals.
Every operation is a function from DataFrame to DataFrame (or a job that
writes partitioned output), so Catalyst plans the whole flow.

Subpackages:
    functions  column expressions: number coercion, text normalization,
               ISO-8601 timestamps, validation rules
    sources    readers for landing tables and files, and writers (sinks)
    operators  table operators: feed order, dedupe, validation, aggregates,
               profiling
    plans      end-to-end jobs and the named queries built from them
    streaming  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
