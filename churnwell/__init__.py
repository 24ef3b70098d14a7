"""Churnwell: Spark data pipelines for customer churn prediction.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: readers, writers and table storage.
* ``ml``: preprocessing, model candidates, tuning, scoring and the model registry.
* ``jobs`` and ``streaming``: restartable batch and streaming jobs that take their paths as arguments.
* ``plans``: predefined queries that take ``(spark, data_dir)`` and read a directory of the standard tables.
"""

__version__ = "0.1.0"
