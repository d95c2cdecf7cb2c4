"""Structured Streaming jobs over the live till feed.

The feed is a folder that receives files of till lines in arrival order.
Every job reads it with :func:`read_feed`, keeps its state in the checkpoint
folder it is given, and writes to an append-only table through Spark's file
sink, so a stopped job restarts from its checkpoint without losing or
repeating rows.
"""
