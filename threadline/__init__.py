"""threadline: supply-chain analytics for a fabric-trading ERP on Spark.

The package loads and validates ERP tables, forecasts monthly demand per
product, turns shortfalls into reorder recommendations and purchase orders,
scores suppliers, and answers whole tables of business questions.  Every
operator is a ``DataFrame -> DataFrame`` function; jobs in ``plans`` and
``streaming`` add the reads and writes around them.
"""

from threadline.sources.tables import ErpSource

__all__ = ["ErpSource"]
