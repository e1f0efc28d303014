"""tidemark: Spark jobs for advertising analytics, product-review analytics and
a support-message stream.

The package is organised by role:

* ``functions`` - column expressions (code lists, exact rounding, text parsing);
* ``sources``   - readers and writers (raw tables, CSV, JSON, keyed tables,
  document collections, message topics);
* ``operators`` - reusable DataFrame operators (line de-duplication, first row
  per key, ranking, distributed row numbering);
* ``plans``     - the jobs and queries of the three workloads;
* ``streaming`` - the streaming message archive.

Every query is a plain function returning a lazy DataFrame, so Catalyst plans
the whole job and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
