"""Outlet register job: which sources in ``news_raw`` are one outlet, spelled differently.

The daily features job takes outlets as sources with ``--outlets``.

Run it on its own::

    python -m closebell.plans.outlets --stages out/stages
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.outlets import outlet_register
from closebell.operators.relevance import relevant_rows
from closebell.sources.stages import StageLayout, read_raw, read_stage, replace_table

REGISTER_SCHEMA = "source string, outlet string, news_count bigint"


def run_outlet_register(spark: SparkSession, layout: StageLayout) -> None:
    """Store the register of the relevant articles in news_raw, replacing an earlier one."""
    replace_table(outlet_register(relevant_rows(read_raw(spark, layout.news_raw))), layout.outlets, [])


def read_outlets(spark: SparkSession, layout: StageLayout) -> DataFrame:
    columns = ["source", "outlet", "news_count"]
    return read_stage(spark, layout.outlets, REGISTER_SCHEMA, columns, written_by="the outlet register job (closebell.plans.outlets)")


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.session import get_spark

    parser = argparse.ArgumentParser(description="Find the sources that are one outlet spelled differently.")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    args = parser.parse_args(argv)
    spark = get_spark("closebell-outlets")
    layout = StageLayout(args.stages)
    run_outlet_register(spark, layout)
    read_outlets(spark, layout).filter("source <> outlet").orderBy("outlet", "source").show(truncate=False)


if __name__ == "__main__":
    main()
