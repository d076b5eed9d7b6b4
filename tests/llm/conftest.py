"""Documents made up for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, shard int, key string, `odd.name` string"


def make_text(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(words))


def make_rows() -> list[tuple]:
    base = [make_text(60, i) for i in range(12)]
    texts = {i: t for i, t in enumerate(base)}
    texts[20] = base[0]                                   # an exact copy
    texts[21] = base[0].replace(" ", "\n", 3) + " "       # equal but for white space
    texts[22] = base[1] + " one more"                     # a near copy
    texts[23] = base[1] + " one more word"
    texts[24] = base[2].upper()                           # the same words in upper case
    texts[25], texts[26], texts[27], texts[28] = None, "", " \n\t", "two words"
    texts[29] = make_text(30_000, 99)                     # very long
    texts[30] = "é" * 50 + "\n" + base[3]
    shared = "A line of boilerplate that very many of the documents share."
    for i in range(31, 38):
        texts[i] = f"{make_text(8, i)}\n {shared.lower() if i % 2 else shared}\t\n{make_text(5, i)}\n"
    rows = [(i, t, [None, "b", "a", ""][i % 4], "clash", 7, "clash", "x") for i, t in texts.items()]
    return [*rows, rows[5], (None, base[4], "a", None, None, None, None)]  # a repeated row, one without a key


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(make_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
