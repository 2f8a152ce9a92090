"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or pages).  The
modules are independent of the retail jobs; they share the array helpers in
``arrays`` and the stored intermediate tables in ``storage``.
"""
