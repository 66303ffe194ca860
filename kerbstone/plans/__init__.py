"""Predefined queries: functions of `(spark, data_dir)` that apply operators to the input tables.

Queries that persist data write to a scratch folder under `spark.checkpoint.dir`. Each module has a
companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""

from datetime import UTC, datetime

# Default current time for the queries.
NOW = datetime(2026, 3, 16, tzinfo=UTC)

# The predefined retrieval queries downsample vehicle timelines with more timestamps than this.
MAX_ROWS_PER_VEHICLE = 5000
