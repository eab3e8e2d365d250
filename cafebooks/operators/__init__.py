"""DataFrame -> DataFrame operators over the ``entries`` table.

Every aggregating operator takes ``by``, the key columns of one business
(``("store_id",)`` by default), added to each groupBy, join and window.
"""
