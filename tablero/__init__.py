"""tablero: build economic and financial time-series panels with Spark.

Landed API pages, feed deliveries, spreadsheets and stored snapshots are decoded,
resampled to monthly and daily panels per entity (``panel_id``), merged with the
stored state, filled, deflated and published again.  Every operator is a plain
``DataFrame -> DataFrame`` function; Spark partitions the work by panel and date.
"""

from tablero.tables import Landing

__all__ = ["Landing"]
