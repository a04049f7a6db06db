"""Structured Streaming jobs over landed documents.

Each job reads landed rows as a file stream with a declared schema, drops
repeated landings in the state store, and writes every micro-batch with
``foreachBatch`` to folders named by batch id.  A batch replayed after a
failure overwrites its own output, so the results are exactly once.
"""
