import datetime
import math


def norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows):
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


def lines_frame(spark, lines, src_file="D-0000-00.dat"):
    """A line table (line_id, src_file, line_no, line) from a list of raw lines."""
    rows = [(i, src_file, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, src_file string, line_no bigint, line string")


def write_tables(spark, folder, **tables):
    for name, frame in tables.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
