"""Structured Streaming jobs over arriving invoice lines and landed files.

Every job checkpoints its progress, and each micro-batch writes into a folder
named after its batch id with overwrite, so a micro-batch replayed after a
failure replaces its own earlier output instead of adding to it.
"""
