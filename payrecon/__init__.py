"""payrecon: payment cleaning and platform settlement reconciliation on Spark.

Two workloads share this package:

* the payments report: clean payment workbook rows, attach a category from the
  catalog and add VAT;
* the settlement reconciliation: roll platform orders up into expected payouts,
  match them to bank deposits in three tiers (exact, fee band, nearest amount),
  classify the variances and emit a double-entry journal.

Everything is expressed with DataFrame operations so that Catalyst plans it and
the work scales with the cluster.  ``payrecon.operators`` holds the
DataFrame-to-DataFrame building blocks, ``payrecon.plans`` the jobs that read a
data folder and compose them, ``payrecon.sources`` the readers and writers and
``payrecon.streaming`` the incremental variants.
"""

from payrecon.config import ReconParams

__all__ = ["ReconParams"]
