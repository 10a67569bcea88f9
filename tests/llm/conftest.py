import random

import pytest
import samples


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def texts():
    return samples.corpus()


@pytest.fixture(scope="session")
def documents(spark, texts):
    return samples.table(spark, texts, **samples.CLASHING).cache()


@pytest.fixture(scope="session")
def empty(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def odd(spark):
    """Repeated rows, a repeated key with two texts, and rows without a key."""
    same = (1, "the same row " * 30, "en", "a", 390)
    data = [same, same, (1, "another text " * 30, "en", "a", 1), (None, None, None, None, None)]
    return spark.createDataFrame([*data, (None, "no key " * 40, None, None, 0)], samples.DOCUMENTS)
