"""Preparation of training text for language models.

Each module holds one operator over DataFrames and the job that applies it to
the ``documents``, ``pages`` or ``conversations`` table of a source folder.
"""
