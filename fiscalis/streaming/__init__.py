"""Structured Streaming pipelines over the published ledger, with restartable sinks."""
