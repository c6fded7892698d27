"""Continuous processing with Structured Streaming.

Every query writes through sinks that survive a restart from its checkpoint
without loss or duplicates: ``foreachBatch`` outputs are keyed by batch id
(a batch that is run again finds its folder and leaves it), and file-sink outputs are
committed through the sink's own log.
"""
