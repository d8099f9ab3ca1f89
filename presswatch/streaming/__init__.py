"""Structured Streaming jobs.

Press data can arrive days late, and a row's validity never depends on other rows' event times, so watermarks would
drop valid data. State is therefore stored in the sink tables, which every micro-batch updates idempotently.
"""
