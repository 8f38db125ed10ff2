"""Operators for training data: tokens, filters, near copies, repeated text, personal data, search.

Each module holds one operator with a DataFrame interface; ``jobs`` applies them to stored tables.
Arrow batches are worked on with numpy inside tasks; Spark partitions and shuffles the rows.
"""
