"""Live transactions: decoding the message topic, enriching and scoring events
with the demand model and the price rule, and live figures.

Every operator here works on batch and streaming DataFrames alike; the
``run_*`` functions start checkpointed Structured Streaming queries.
"""
