"""Drug shortage analytics and risk scoring on Apache Spark.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from ``sources``
(readers and writers), ``operators`` (DataFrame transformations), ``model`` (training, scoring and
evaluation) and ``functions`` (column expressions).
"""

__version__ = "0.1.0"
