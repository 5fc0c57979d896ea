"""tessera: audit, repair and search the metadata catalogue of a file archive on Spark.

Every public function maps DataFrames to DataFrames.  Reading side inputs
(spot maps, manifests, deposit logs, listings, tape inventories) lives in
``tessera.sources``, writing in ``tessera.sinks``; the work itself is in
``tessera.operators`` and the ready-made jobs over a folder of tables are in
``tessera.plans``.
"""

__version__ = "0.1.0"
