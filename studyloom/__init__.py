"""Clinical-trial data derivation and safety reporting on Apache Spark.

Packages, from the most general to the most specific:

- ``functions``: column expressions (dates, flags, report cells, exact statistics).
- ``sources``: explicit schemas, readers, and tables with atomic overwrites.
- ``operators``: generic DataFrame transformations that handle key skew.
- ``plans``: clinical derivations and reports as DataFrame transformations.
- ``models``: regressions, classifiers and signal detection.
- ``jobs`` and ``streaming``: read inputs, run plans and publish the results.
- ``queries``: every result exposed as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
