"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data accept an ``output``
path, which defaults to a new directory under ``spark.checkpoint.dir``. Most modules have a companion ``_sql``
module with equivalent plain SQL, used as documentation and as a reference implementation in tests.
"""

from datetime import datetime

# Query defaults: the reporting timestamp, the registered model versions in use,
# and the champion's accuracy at release and at its latest evaluation.
AS_OF = datetime(2025, 7, 1)
CHAMPION_VERSION = "7"
CHALLENGER_VERSION = "8"
ACCURACIES = (0.90, 0.82)
