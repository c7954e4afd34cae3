"""Turn repeated captures of ratio-board web tables into time series.

Stored page captures become table rows, rows become records under a
per-source layout, records accumulate in an append-only history, and the
history yields trend tables with one value per capture minute.
"""
