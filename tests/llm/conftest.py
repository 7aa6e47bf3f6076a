import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, kept int, batch int"


def sentence(rng, size):
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 6))) for _ in range(size))


@pytest.fixture(scope="session")
def texts():
    """Texts with shared passages, near copies, copies, blanks and one long text, by id."""
    rng = random.Random(5)
    shared = [sentence(rng, n) for n in (13, 40, 120)]
    out = {}
    for i in range(60):
        parts = [sentence(rng, rng.randint(0, 60)), shared[i % 3] if i % 2 else "", sentence(rng, 5)]
        out[i] = "\n".join(parts)
    out[60], out[61], out[62], out[63] = out[7], out[7] + " tail", out[9].upper(), sentence(rng, 4000) + " " + shared[1]
    return out | {64: "", 65: None, 66: " \n ", 67: "a " * 300, 68: "a " * 310, 69: "x" * 1500, 70: "one two", 71: "One two"}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "r", 1, i) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def definitions():
    """The tokenizers' definitions by file name."""
    out = {}
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            out[name] = file.read()
    return out
