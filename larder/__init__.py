"""larder: an incremental food-delivery warehouse on Apache Spark.

Staged order-system, loyalty-system and delivery-service records (JSON payloads in
envelope tables) are shredded into typed columns, loaded into dimensions and facts
with cursor-based increments and keyed merges, and rolled up into two financial
marts: a daily restaurant settlement report and a monthly courier ledger.

Every transformation is a DataFrame function; reading and writing go through Spark's
own readers and writers.
"""

__version__ = "0.1.0"
