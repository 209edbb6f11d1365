"""Preparing text corpora for training language models.

Operators on a ``documents`` table (``doc_id``, ``text``): removing repeated lines, passages and
near copies, finding personal data and toxic text, keeping benchmark items out, scoring and
counting tokens, packing sequences; and nearest neighbours over an ``embeddings`` table.
Each operator is a module; :mod:`cobuy.llm.jobs` applies them to a folder of Parquet tables.
"""
