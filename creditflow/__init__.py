"""creditflow: consumer-loan feed cleaning, summaries, scoring and reporting on Spark.

Subpackages: ``functions`` (column expressions and the scorecard), ``sources``
(feed reads, warehouse and catalog helpers, JDBC), ``operators`` (DataFrame to
DataFrame transformations), ``plans`` (jobs over a data folder) and
``streaming`` (incremental jobs).  ``creditflow.jobs`` lists every job.
"""

__version__ = "0.1.0"
