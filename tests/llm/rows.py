"""Small documents made up for the tests, odd ones among them."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall((text or "").encode())


def prose(rng, n, stock=400):
    return " ".join(f"w{rng.randrange(stock)}{'aeiou'[rng.randrange(5)]}" for _ in range(n))


def frame(spark, texts, lang="en", source="s1"):
    rows = [(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "é ß ñ", "x y z", "same same same same same", "l1\nl1\n\nl1 \nl2", "<|endoftext|> a", "a" * 5000]


def odd_documents(spark):
    """Nulls in every column, repeated rows and ids, empty and long texts."""
    rng = random.Random(5)
    rows = [(i, t, "en", "s1", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100, prose(rng, 900), None, None, None), (None, prose(rng, 80), "de", "s2", 3), (None, None, None, None, None)]
    rows += [(101, "twice " * 60, "en", "s1", 4)] * 2 + [(102, "p q r", "en", "s1", 4), (102, "other text", "de", None, 4)]
    return spark.createDataFrame(rows, SCHEMA)
