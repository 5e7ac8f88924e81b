"""Structured Streaming jobs: the sales fact, daily company revenue and partner change rules.

Each stream is processed with ``foreachBatch`` under a checkpoint.  A
micro-batch first stages its raw rows under its batch id (rewriting the
same folder on replay), then recomputes the keys it touched from everything
staged so far and replaces those keys in the output tables.  Because the
recomputation depends only on staged input, a replayed batch or a restart
gives the same tables, late rows are never dropped (there is no watermark),
and the order of arrival does not matter.
"""
