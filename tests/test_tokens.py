from pyspark.sql import functions as F

from basketmine.functions.ordering import item_order_key
from basketmine.functions.tokens import clean_item, split_tokens


def test_split_tokens_edges(spark):
    rows = [
        ("\t 1  2\t3\r",),
        ("   ",),
        (None,),
        ("",),
        ("a b c　d",),  # no-break and ideographic spaces are not separators
        ("x x\x0by\x0cz\n",),
    ]
    df = spark.createDataFrame(rows, "line string").select(split_tokens(F.col("line")).alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got == [["1", "2", "3"], [], [], [], ["a b", "c　d"], ["x", "x", "y", "z"]]


def test_clean_item(spark):
    rows = [(" 7301\t",), ("​7301",), ("   ",), (None,), ("K102",)]
    df = spark.createDataFrame(rows, "item string").select(clean_item(F.col("item")).alias("c"))
    assert [r["c"] for r in df.collect()] == ["7301", "​7301", None, None, "K102"]


def test_item_order_numeric_first(spark):
    items = ["10", "9", "009", "a", "B", "0", "99999999999999999999999"]
    df = spark.createDataFrame([(i,) for i in items], "item string")
    ordered = [r["item"] for r in df.orderBy(item_order_key(F.col("item"))).collect()]
    assert ordered == ["0", "009", "9", "10", "99999999999999999999999", "B", "a"]


def test_unusual_line_ends_are_part_of_tokens(spark):
    lines = spark.createDataFrame([("12 \u2028",), ("12 \u0085",), ("7\u2029 ",)], "line string")
    got = [r[0] for r in lines.select(split_tokens(F.col("line"))).collect()]
    assert got == [["12", "\u2028"], ["12", "\u0085"], ["7\u2029"]]
