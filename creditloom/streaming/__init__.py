"""Structured Streaming jobs and the queries built on them.

Every job takes a ``sink`` and a ``checkpoint`` location and returns the sink's store. By default it
processes the available data and returns; with a trigger interval in ``every``, such as
``"10 seconds"``, it runs until stopped. Restarting with the same locations neither loses nor
duplicates rows. No job uses a watermark, so late data is never dropped.
"""
