"""Structured Streaming forms of the live dashboard figures and feeds.

Each stream reads a shop table folder with the file source (event time from the rows), keeps
its state in the checkpoint folder, and writes to an output folder; a reader turns the output
into the final result. Restarting from the checkpoint neither loses nor double-counts rows:
batches are replayed from the offset log and readers keep one write per batch id.
"""
