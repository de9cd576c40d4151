"""Where data comes from and goes to.

* ``staging``: scans of the staged envelope tables and the envelope wrapper.
* ``store``: the warehouse table store (versioned dimensions, append-only facts,
  partition-overwritten marts) and its append-only cursor log.
* ``feed``: the paged delivery-service feed as a Spark Python data source, and feeds
  over already-delivered records.
"""
