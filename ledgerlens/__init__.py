"""Payment reconciliation and multi-currency revenue analysis on Apache Spark.

The package is organised by role:

* ``sources``   - reading the ERP, gateway and shop tables, parsing gateway CSV
                  exports and storing results (tables, snapshots, reports).
* ``functions`` - reusable column expressions (periods, money, references).
* ``operators`` - DataFrame-in / DataFrame-out building blocks.
* ``plans``     - whole jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
