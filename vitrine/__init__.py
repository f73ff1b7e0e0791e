"""vitrine: a Spark-native loader for a layered online-shop warehouse.

Raw archives are cleaned into a normalised *source* layer, extracted day by day
into a partitioned *stage* layer, and promoted into keyed *target* tables
(latest-wins upserts, type-2 price history, flattened seller feeds). Marts and
data-quality reports read those layers. Every step is a DataFrame plan, so
Catalyst prunes, pushes filters down and picks join strategies.

Sub-packages:

- ``functions``  column expressions: text parsers, day keys, JSON decoding
- ``operators``  DataFrame -> DataFrame building blocks (keyed reads, SCD2, checks)
- ``sources``    readers and writers: archives, layer tables, JDBC, HTTP feeds
- ``plans``      the jobs and marts, each callable as ``job(spark, tables_dir)``
- ``streaming``  Structured Streaming versions of the continuous loads
"""

__version__ = "0.1.0"
