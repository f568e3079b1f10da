"""cohortlens: customer cohort, RFM and segmentation analytics for invoice-line data on Spark.

Every job is a DataFrame-to-DataFrame function. Inputs are read from parquet tables
(``invoice_lines``, ``landing_lines``, ``customer_accounts``) in a folder given by the caller;
stage outputs are written below a shared workspace folder taken from the session
(``spark.checkpoint.dir``), never a machine-local one.
"""

__version__ = "0.1.0"
