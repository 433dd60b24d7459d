"""Streaming loads.

The target table holds the stream's state, so there is no watermark and late data is never dropped.
Spark may replay a micro-batch; a receipt committed with the batch's rows makes the replay a no-op.
"""
