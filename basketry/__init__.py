"""Retail demand analytics on Spark.

The package turns raw grocery order exports into a cleaned, quarantined
wide fact, quality-gated marts, daily demand panels, forecasts and anomaly
alerts.  Every stage is a DataFrame transformation that Catalyst plans and
the cluster executes; only model fitting per series drops into grouped
pandas work on the executors.

Layout:

* ``sources``   - reading the raw exports, the table store, CSV and snapshot I/O
* ``functions`` - column expressions shared by several operators
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the jobs that read a source folder and compose operators
* ``streaming`` - incremental maintenance of the cleaned tables and demand
"""

__version__ = "0.1.0"
