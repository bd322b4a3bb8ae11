"""The batch job as a program: ``spark-submit --py-files .. basketmine/__main__.py INPUT OUTPUT``.

INPUT holds the text data ``D.dat`` (baskets) and ``U.dat`` (user baskets),
each a file or a folder of part files with one basket per line.  The itemsets
are written to ``OUTPUT/freqItemset`` and one item per user to
``OUTPUT/recommends``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from basketmine.config import DEFAULT_SUPPORT
from basketmine.plans.batch_job import run_batch_job


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Mine baskets and recommend one item to each user.")
    parser.add_argument("input", help="folder holding D.dat and U.dat")
    parser.add_argument("output", help="folder for freqItemset and recommends")
    parser.add_argument("--support", type=float, default=DEFAULT_SUPPORT)
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("basketmine").getOrCreate()
    source = args.input.rstrip("/")
    run_batch_job(spark, f"{source}/D.dat", f"{source}/U.dat", args.output.rstrip("/"), args.support)


if __name__ == "__main__":
    main()
