import os

import pytest

ROWS = "doc_id long, text string, source string, size string"

#: Texts made up for the tests: empty, blank, odd characters, one very long, copies and near copies.
BASE = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    None, "", " \t\r\n", "\n\n", "a", "a b", "A  b\tc\x0bd\x0ce", "It's we'll  DON'T   stop　now .\n  end  ",
    "emoji \U0001f469‍\U0001f4bb é ﬁ éÉ İ �", "x<|endoftext|>y  <|endoftext|>", "<|endoftext|>",
    "  <|endoftext|> !!<|endoftext|>", "0123456789 " * 30, "\x00\x01\x1c\x1f\x7f\x85  z", "same line\nother\nsame line",
    BASE, BASE.upper(), BASE, BASE.replace("word60", "changed"), BASE.replace("word5 ", "other "), BASE.replace("word119", "last"),
    "long " * 40_000 + "\n" + "y" * 5_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Every text above, some rows twice, null keys and sources, and a column whose name clashes."""
    rows = [(i, t, ["b", None, "a", "é"][i % 4], "extra") for i, t in enumerate(TEXTS)]
    rows += [rows[7], rows[15], (None, "no key at all", None, None), (None, None, "a", None)]
    return spark.createDataFrame(rows, ROWS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ROWS)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def folders():
    return [os.path.join(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.001", "odd")
            if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], name))]
