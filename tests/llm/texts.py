"""Small made-up documents for the tests, odd ones included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 8))) for _ in range(n))


def texts():
    base, passage = sentence(1, 120), sentence(2, 50)
    edited = base.split(" ")
    edited[60] = "CHANGED"
    return [
        (1, base, "en", "a", 0),
        (2, " ".join(edited), "en", "a", 0),
        (3, base.upper(), "en", "b", 0),
        (4, sentence(3, 60) + "\n" + passage + ".\n" + sentence(4, 40), "en", "a", 0),
        (5, passage + "\t" + sentence(5, 30) + "   x " + passage, None, "a", 0),
        (6, "", "en", "b", 0),
        (7, None, "en", None, None),
        (8, " \n\t ", "en", "a", 3),
        (9, "one two three", "en", "a", 0),
        (9, "one two three", "en", "a", 0),
        (10, "ONE two three", "en", "c", 0),
        (None, sentence(6, 30), "en", "a", 0),
        (11, sentence(7, 9000), "de", "a", 0),
        (12, "same line here\n" * 12 + "é ü 漢字 \U0001f600 # $ <|endoftext|>", "en", "a", 0),
        (13, sentence(8, 20) + "   \n " + sentence(9, 20) + "  ", "en", "b", 0),
    ]


def documents(spark, rows=None):
    return spark.createDataFrame(texts() if rows is None else rows, SCHEMA)


def key(row):
    return tuple((x is None, x) for x in row)
