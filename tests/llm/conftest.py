import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from sparkcare.session import local_session

#: Invented texts with what tables hold at their edges: nothing, blanks, signs, other scripts, very long words.
ODD_TEXTS = [None, "", "  \n\t ", "a", "It's 12,5 o'clock.\n\nDON'T  stop!", "naïve café 日本語 テスト 🎉", "x" * 5000,
             "a<|endoftext|>b", "one two three " * 2000, "ΣΑΣ İstanbul, Kİ. ½ x²", "a\x1cb a\xa0b", "tail \n",
             "a\tb\tc\n\n", "a\tb\tc   d"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="sparkcare-llm-tests")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts twice, with a null id and columns whose names operators use themselves."""
    rows = [(i if i else None, t, "kept") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").withColumnRenamed("n_tokens", "count")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
