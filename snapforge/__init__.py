"""snapforge: monthly registry snapshots to clean, current Parquet tables on Spark.

Importing the package starts no Spark session. Operators are plain
DataFrame -> DataFrame or Column -> Column functions; jobs in
``snapforge.plans`` read landed tables and publish Bronze, Silver and Gold.
"""

__version__ = "0.1.0"
