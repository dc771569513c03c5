"""Command line: run one job against a source folder and an output folder.

    python -m balcao sales-load --source /data/raw --out /lake
    python -m balcao sales-report --source /data/raw --out /lake
    python -m balcao payments --source /data/raw --out /lake/cobranca --run-date 2024-01-25
    python -m balcao payments-csv --files '/landing/entrada/2024-01-25/*.csv' --out /lake/cobranca
    python -m balcao payments-stream --landing '/landing/entrada/*/*.csv' --out /lake/cobranca_stream --progress /lake/_progress
    python -m balcao users-load --source /data/raw --out /lake/usuarios
    python -m balcao users-api --url https://api.example/users --out /lake/usuarios
    python -m balcao query revenue_vs_target --source /data/raw

Spark settings come from the usual places (spark-submit, spark-defaults);
``--master`` is only for runs outside a cluster.
"""

from __future__ import annotations

import argparse
import logging
import posixpath
import sys

from balcao.plans import payments, sales, users
from balcao.session import build_session
from balcao.sources.sinks import replace_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m balcao", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master for runs outside a cluster, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)

    for name in ("sales-load", "sales-report", "users-load"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder holding the raw tables")
        p.add_argument("--out", required=True, help="folder the tables are written to")

    p = sub.add_parser("payments")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--run-date", action="append", dest="run_dates", help="run date YYYY-MM-DD; repeat for several")

    p = sub.add_parser("payments-csv")
    p.add_argument("--files", required=True, help="path or glob of payment CSV files")
    p.add_argument("--out", required=True)
    p.add_argument("--run-date", action="append", dest="run_dates")

    p = sub.add_parser("payments-stream")
    p.add_argument("--landing", required=True, help="glob of landing CSV files")
    p.add_argument("--out", required=True)
    p.add_argument("--progress", required=True, help="checkpoint folder of the stream")
    p.add_argument("--every", default=None, help="poll interval such as '5 minutes'; omit to process what is there")
    p.add_argument("--max-files", type=int, default=16)

    p = sub.add_parser("users-api")
    p.add_argument("--url", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--page-size", type=int, default=30)

    p = sub.add_parser("query")
    p.add_argument("name", help="a query function of balcao.plans.sales, payments or users")
    p.add_argument("--source", required=True)
    p.add_argument("--rows", type=int, default=50)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session(args.master)

    if args.job == "sales-load":
        sales.load_sales(spark, args.source, posixpath.join(args.out, "vendas"))
        sales.load_targets(spark, args.source, posixpath.join(args.out, "metas"))
    elif args.job == "sales-report":
        table = sales.load_sales(spark, args.source, posixpath.join(args.out, "vendas"))
        targets = sales.load_targets(spark, args.source, posixpath.join(args.out, "metas"))
        replace_table(sales.indicator_report(table, targets), posixpath.join(args.out, "relatorio_indicadores"))
    elif args.job == "payments":
        rows, files = payments.payment_rows(spark, args.source), payments.payment_files(spark, args.source)
        run = payments.run_payments(spark, rows, files, args.out, args.run_dates)
        logging.info("payment counts: %s", run.counts)
    elif args.job == "payments-csv":
        run = payments.run_payment_csv(spark, args.files, args.out, args.run_dates)
        logging.info("payment counts: %s", run.counts)
    elif args.job == "payments-stream":
        from balcao.streaming import start_payment_csv_stream

        start_payment_csv_stream(
            spark, args.landing, args.out, args.progress, max_files_per_trigger=args.max_files, processing_time=args.every
        ).awaitTermination()
    elif args.job == "users-load":
        paths = users.load_users(users.user_pages(spark, args.source), args.out)
        users.load_indicators(spark, users.read_user_tables(spark, paths), posixpath.join(args.out, "indicadores"))
    elif args.job == "users-api":
        paths = users.load_users_from_api(spark, args.url, args.out, args.page_size)
        users.load_indicators(spark, users.read_user_tables(spark, paths), posixpath.join(args.out, "indicadores"))
    elif args.job == "query":
        for module in (sales, payments, users):
            fn = getattr(module, args.name, None)
            if callable(fn):
                fn(spark, args.source).show(args.rows, truncate=False)
                break
        else:
            print(f"unknown query {args.name}", file=sys.stderr)
            return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
