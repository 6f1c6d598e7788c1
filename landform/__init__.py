"""landform: turn landed CRM, billing and advertising records into typed analytics tables on Spark.

Sub-packages:

* ``sources``   - readers and writers: landed API pages, delimited dumps, table replacement.
* ``functions`` - column expressions: money, dates, text, identifiers, JSON trees.
* ``operators`` - DataFrame -> DataFrame building blocks: flatten, split, decode, profile.
* ``plans``     - whole jobs and marts that read named tables from a folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
