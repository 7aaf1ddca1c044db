"""tagweave: customer tagging and audience analytics on Spark DataFrames.

A five-level tag catalog drives jobs that turn member, order, order-line and
web-log tables into per-member tags (rule matches, behavioural statistics and
Spark ML segmentations), merge them into list profiles and answer audience
queries over those profiles.

Layout:

* ``sources``   - table readers, catalog-driven typed scans, bulk files, sinks
* ``functions`` - Column-level helpers (rule parsing, time parsing, masking)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - complete jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming ingestion of web logs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
