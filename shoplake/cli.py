"""Command line: run a layered refresh, or only its checks, as one Spark application.

    python -m shoplake refresh --sources s3://raw/shop --warehouse s3://lake/shop \\
        [--layer silver] [--target prod] [--resume]
    python -m shoplake check --sources s3://raw/shop --warehouse s3://lake/shop [--layer silver] [--target prod]

(or ``spark-submit`` a two-line script calling :func:`main`, with the package on
``--py-files``).

With ``--layer`` only that layer is rebuilt from the stored layer before it and the
application exits non-zero when an assertion fails (after writing). Without it all
four layers run in order and the run stops at the first failing layer. ``LAYER``
and ``TARGET`` environment variables are read when the options are absent, so a
scheduler can set them per job.

``check`` runs the assertions on the sources and the stored tables, or on one layer,
writes nothing, and exits non-zero when one fails.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from shoplake.operators.quality import COMPOSITE_KEYS, QUALITY_LAYERS, RULES, QualityGateError
from shoplake.plans import refresh
from shoplake.plans.layers import LAYERS


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="shoplake")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild and check layers")
    c = sub.add_parser("check", help="check stored tables without writing any")
    for command, layers in ((r, LAYERS), (c, QUALITY_LAYERS)):
        command.add_argument("--sources", required=True, help="folder holding the raw <name>.parquet sources")
        command.add_argument("--warehouse", required=True, help="shared folder for stored layer tables")
        command.add_argument("--layer", default=os.environ.get("LAYER"), choices=layers)
        command.add_argument("--target", default=os.environ.get("TARGET", "prod"))
    r.add_argument("--resume", action="store_true", help="rebuild only missing or stale tables")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    from shoplake.session import configure

    spark = configure(SparkSession.builder.appName(f"shoplake-{args.command}").getOrCreate())
    if args.command == "check":
        layers = [args.layer] if args.layer else QUALITY_LAYERS
        report = refresh.check_stored(spark, args.sources, args.warehouse, layers, args.target, (*RULES, *COMPOSITE_KEYS))
        for row in report:
            print(json.dumps(dict(zip(("layer", "table_name", "column_name", "check_name", "failures", "passed"), row, strict=True))))
        return 0 if all(passed for *_, passed in report) else 1
    try:
        if args.layer:
            rows = refresh.refresh_one_layer(spark, args.sources, args.warehouse, args.layer, args.target)
        else:
            rows = refresh.refresh_layers(spark, args.sources, args.warehouse, target=args.target,
                                          only_stale=args.resume)
    except QualityGateError as exc:
        print(json.dumps({"failed_layer": exc.layer, "failures": exc.failed}, default=str))
        return 1
    for layer, table, count, passed in rows:
        print(json.dumps({"layer": layer, "table": table, "rows": count, "passed": passed}))
    failed = [r for r in rows if r[3] is False]
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
