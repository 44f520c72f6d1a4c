"""Preparing text corpora for training language models.

Each module holds one operator over a DataFrame; ``breachboard.llm.jobs``
applies them to stored tables. Nothing else in the library imports this
subpackage.
"""
