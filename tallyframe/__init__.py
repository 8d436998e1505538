"""tallyframe: DataFrame operators for text statistics, search-log analysis,
JSON-lines records, ranking, partitioned export, versioned cell tables and
date columns, built from Spark's own functions.

Every operator is a plain function from DataFrame to DataFrame, so it composes
with ``df.transform``. Jobs in :mod:`tallyframe.plans` wire operators to tables
and output folders; :mod:`tallyframe.streaming` runs the incremental forms.
"""

__version__ = "0.1.0"
