"""Streaming jobs that incrementally update stored tables from an input table.

Each call processes the files that have arrived since the last call with the same ``output``, then
returns the stored result. ``batch_files`` limits the number of files per micro-batch. Late data is
never dropped, and only the online model's versions depend on batch boundaries or arrival order.
That rules out watermarks, so unbounded state is kept in the stored tables rather than in memory.
"""
