from pyspark.sql import functions as F

from basketmine.operators.numbering import number_rows


def test_positions_follow_the_total_order_with_a_hot_file(spark):
    rows = [(i, "D-0000-01.dat", i * 3, None) for i in range(3000)]  # one file holds most rows
    rows += [(10_000 + i, f"D-0000-0{i % 3 + 2}.dat", i, None) for i in range(300)]
    rows += [(20_000 + i, "D-0000-00.dat", 5 - i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "line_id bigint, src_file string, line_no bigint, line string").repartition(7)
    got = {r["line_id"]: r["row_no"] for r in number_rows(df, ["src_file", "line_no", "line_id"], "row_no").collect()}
    want = {row[0]: i for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}
    assert got == want


def test_empty_input_numbers_nothing(spark):
    df = spark.createDataFrame([], "k bigint")
    assert number_rows(df, [F.col("k")], "row_no").count() == 0
