"""Command line: ``spark-submit --py-files cobuy.zip cobuy/__main__.py <command> ...``, or
``python -m cobuy <command> ...`` with a local session.

Commands:

* ``refresh LANDING WAREHOUSE [--prefix P]``: ingest the CSV folder, rebuild and publish the
  similarity pairs (the daily run);
* ``recommend-all WAREHOUSE OUTPUT [--limit K]``: write every product's ranked neighbours from
  the published pairs, sorted by product so that lookups can skip row groups;
* ``changes WAREHOUSE OUTPUT [--limit K]``: write the lists that the latest publication changed;
* ``profile WAREHOUSE``: print the input profile;
* ``stream LINES ORDERS CHECKPOINT STATE WAREHOUSE``: keep the published pairs current from
  Parquet files of order lines and orders as they land.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql.types import StructType

from cobuy.operators.profile import dataset_profile
from cobuy.operators.recommend import recommend_all
from cobuy.plans.incremental import IncrementalSimilarity
from cobuy.plans.refresh import SIMILARITY_TABLE, daily_refresh, published_changes
from cobuy.session import build_session
from cobuy.sources.schemas import DECLARED_DDL
from cobuy.sources.store import TableStore
from cobuy.streaming.similarity import start_similarity_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cobuy", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="ingest a landing folder and publish the similarity pairs")
    refresh.add_argument("landing")
    refresh.add_argument("warehouse")
    refresh.add_argument("--prefix", default="")
    refresh.add_argument("--min-purchases", type=int, default=5)
    refresh.add_argument("--max-products", type=int, default=1000, help="0 keeps every product")
    refresh.add_argument("--threshold", default="0.1")
    refresh.add_argument(
        "--declared-types",
        action=argparse.BooleanOptionalAction,
        help="load known tables with declared types (default: those with the declared columns)",
    )
    refresh.add_argument(
        "--multi-line-tables",
        default=None,
        help="comma-separated tables whose fields may hold line breaks (default: all but known ones without free text)",
    )

    batch = sub.add_parser("recommend-all", help="write every product's ranked neighbours")
    batch.add_argument("warehouse")
    batch.add_argument("output")
    batch.add_argument("--limit", type=int, default=5)

    changes = sub.add_parser("changes", help="write the lists that the latest publication changed")
    changes.add_argument("warehouse")
    changes.add_argument("output")
    changes.add_argument("--limit", type=int, default=5)

    prof = sub.add_parser("profile", help="print the input profile")
    prof.add_argument("warehouse")

    stream = sub.add_parser("stream", help="keep the published pairs current from landed Parquet files")
    stream.add_argument("lines", help="folder where order-line files land")
    stream.add_argument("orders", help="folder where order files land")
    stream.add_argument("checkpoint", help="the stream's checkpoint folder")
    stream.add_argument("state", help="folder of the incremental state")
    stream.add_argument("warehouse", help="table store that receives item_similarity")
    stream.add_argument("--files-per-batch", type=int, default=16)
    stream.add_argument("--available-now", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(app_name=f"cobuy-{args.command}")
    if args.command == "refresh":
        pairs = daily_refresh(
            spark,
            args.landing,
            args.warehouse,
            args.prefix,
            args.min_purchases,
            args.max_products or None,
            args.threshold,
            args.declared_types,
            None if args.multi_line_tables is None else set(args.multi_line_tables.split(",")),
        )
        logging.getLogger("cobuy").info("published %d pairs", pairs.count())
    elif args.command == "recommend-all":
        pairs = TableStore(spark, args.warehouse).read(SIMILARITY_TABLE)
        ranked = recommend_all(pairs, args.limit)
        ranked.repartitionByRange("product_id").sortWithinPartitions("product_id", "rank").write.mode(
            "errorifexists"
        ).parquet(args.output)
    elif args.command == "changes":
        published_changes(TableStore(spark, args.warehouse), args.limit).write.mode("errorifexists").parquet(args.output)
    elif args.command == "stream":
        lines_schema = StructType.fromDDL(DECLARED_DDL["order_items"])
        orders_schema = StructType.fromDDL(DECLARED_DDL["orders"])
        engine = IncrementalSimilarity(spark, args.state, TableStore(spark, args.warehouse))
        query = start_similarity_stream(
            spark,
            args.lines,
            lines_schema,
            args.orders,
            orders_schema,
            args.checkpoint,
            engine,
            files_per_batch=args.files_per_batch,
            available_now=args.available_now,
        )
        query.awaitTermination()
    elif args.command == "profile":
        store = TableStore(spark, args.warehouse)
        dataset_profile(
            store.read("customers"), store.read("products"), store.read("orders"), store.read("order_items")
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
