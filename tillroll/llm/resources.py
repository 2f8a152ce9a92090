"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

BPE_PIECES = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"


def vocabulary_file(name: str, path: str | None = None) -> bytes:
    """The contents of ``path``; by default of ``name`` in the folder that TOKENIZER_DIR names.

    The file is read where the job is planned and travels with the tasks, so
    executors need no copy of it.  Vocabularies are a few megabytes whatever
    the size of the corpus.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
