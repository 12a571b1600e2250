import os

import pytest

from odd_texts import ODD_TEXTS


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark, data_root):
    """Texts of the ``documents`` table in two sizes: real-looking rows, and rows with nulls and repeats."""
    return [row.text for name in ("sf0.001", "odd") for row in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("text").collect()]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and repeated ids, odd texts, and columns named like the operators' own."""
    rows = [(None if k == 3 else k, text, "x", k) for k, text in enumerate(ODD_TEXTS)] + [(5, "a b", "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, print long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
