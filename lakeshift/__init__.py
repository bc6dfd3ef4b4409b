"""Relocate data-lake tables to a new storage container with Spark.

The package plans which databases and tables are in scope from control tables and a
catalog snapshot, derives each table's new location, copies tables with distributed
Spark jobs, reconciles row counts, keeps per-database ledgers of every outcome so that
failures can be retried on their own, and produces the statements that repoint the
catalog, for review.

Subpackages:

* ``functions`` - column expressions (name tokens, location parsing, statuses, ...).
* ``sources``   - declared table schemas, readers, catalog listing and ledger storage.
* ``operators`` - the DataFrame transformations that answer each question.
* ``plans``     - whole jobs composed from operators: scope, plan, copy, retry, cutover.
* ``streaming`` - Structured Streaming variants of the ledger and progress views.
"""

__version__ = "0.1.0"
