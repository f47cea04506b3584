"""Structured Streaming jobs over the marketplace exports.

Each job reads a raw table as a file stream with its declared schema, keeps
its progress in a checkpoint folder and writes through ``foreachBatch`` in a
way that makes replaying a micro-batch harmless: output of batch ``n`` goes to
a folder named for ``n`` and is overwritten when the batch is replayed after a
failure. A restart from the checkpoint therefore neither loses nor doubles
rows.
"""
