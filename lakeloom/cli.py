"""Command-line entry point for the raw-file load of one source descriptor.

    python -m lakeloom.cli --env dev --source crm --entity customers_v1 --base-dir /lake/artifacts

Extra `--key value` arguments are accepted and ignored, so schedulers can pass their own."""

from __future__ import annotations

import argparse
import sys

from lakeloom.session import build_session
from lakeloom.sources.descriptors import ingest_source


def parse_args(argv: list[str]) -> tuple[argparse.Namespace, list[str]]:
    parser = argparse.ArgumentParser(prog="lakeloom", description="Land one source entity's files into bronze.")
    parser.add_argument("--env", required=True)
    parser.add_argument("--source", required=True)
    parser.add_argument("--entity", required=True)
    parser.add_argument("--base-dir", required=True, help="folder holding source/{source}/{entity}.yml")
    parser.add_argument("--schema-location", default=None)
    parser.add_argument("--master", default=None, help="Spark master when run outside spark-submit")
    return parser.parse_known_args(argv)


def main(argv: list[str] | None = None) -> str:
    args, _extra = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master)
    target = ingest_source(spark, args.env, args.source, args.entity, args.base_dir, schema_location=args.schema_location)
    print(target)
    return target


if __name__ == "__main__":
    main()
