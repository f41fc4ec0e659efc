"""The named queries and jobs.

Every public function takes ``(spark, data_dir, **parameters)``: ``data_dir``
is the folder holding one Parquet table per log (``feed_actions.parquet``,
``message_actions.parquet``, ``experiments.parquet``). Queries return a lazy
DataFrame; jobs also write their side outputs (outbox, CSV, tables) under the
output folder described in :func:`feedpulse.sources.sinks.output_dir`.
"""
