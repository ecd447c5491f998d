"""tallyport: incremental, manifest-described Parquet exports of billing and telemetry tables on Spark.

The package is organised by what each layer does:

* ``functions``  - column expressions: billing periods, partition path fields, manifest JSON, regions.
* ``sources``    - readers: source tables and export-tree listings (with run markers).
* ``operators``  - DataFrame -> DataFrame building blocks: selection with corrections, region
  enrichment, monthly statistics, export-tree inventory, manifest checks, sinks.
* ``plans``      - whole jobs composed from the operators: the monthly billing export, snapshot
  exports, the daily multi-table run, read-back audits, replays and the consumer merge.
* ``streaming``  - Structured Streaming versions of the exports and of the monthly statistics.

``python -m tallyport daily ...`` runs a tenant's daily export; ``python -m tallyport report ...``
runs one ready-made job over a folder of tables (see ``tallyport.__main__``).
"""

from tallyport.settings import ExportSettings

__all__ = ["ExportSettings"]
