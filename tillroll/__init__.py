"""tillroll: retail invoice-line analytics on Apache Spark.

Raw invoice lines become typed (bronze), cleaned (silver) and feature-rich
(gold) Parquet layers; invoice, customer and product marts are built from
gold; reports, dashboard figures and lookups are answered from the layers and
marts; the same cleaning and aggregation run incrementally with Structured
Streaming.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
