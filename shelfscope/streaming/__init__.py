"""Structured Streaming jobs: sales lines, service outputs and questions as they arrive.

All streams read files with a declared schema, keep their progress and state
in a checkpoint folder, and write through sinks that tolerate a replayed
micro-batch, so a stopped or failed query restarts without loss or double
counting.
"""
