import os

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, count int, tag string"


@pytest.fixture
def documents(spark: SparkSession):
    """Builds documents from texts, with two extra columns whose names operators use too."""
    return lambda texts: spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences; equal numbers give equal text."""
    import random

    def write(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("aeiourstln") for _ in range(draw.randint(2, 9))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def vocabulary_folder():
    return os.environ["TOKENIZER_DIR"]
