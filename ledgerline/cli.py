"""Command line: run one job over a folder of tables and show, write or publish its result.

    spark-submit --py-files ledgerline.zip -m ledgerline card_points --tables /data/bank --show 20
    python -m ledgerline advance_levy_summary --tables /data/bank --as-of 2020-07-01 --out /data/out/levy
    python -m ledgerline publish advance_levy --tables /data/bank --root /data/published/levy

Jobs are looked up as ``<name>_job`` in the plan modules; ``publish`` runs a
``publish_<name>`` function (detail and summary written together, behind the
job's gates).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.plans import arrears, cards, credit, loans, staff, statements, whatif
from ledgerline.session import build_session
from ledgerline.streaming import levy_stream, movement_load

MODULES = (arrears, cards, credit, loans, staff, statements, whatif, movement_load, levy_stream)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and not name.startswith("_"):
                found[name[:-4]] = fn
    return found


def publishers() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("publish_") and callable(fn) and list(inspect.signature(fn).parameters)[:3] == ["spark", "base", "root"]:
                found[name[len("publish_"):]] = fn
    return found


def _params(fn, args) -> dict:
    accepted = inspect.signature(fn).parameters
    out = {}
    for key, value in (("as_of", args.as_of), ("year", args.year), ("month", args.month),
                       ("period", args.period)):
        if value is not None and key in accepted:
            out[key] = int(value) if key in ("year", "period") else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'publish' followed by a job name, or 'list'")
    parser.add_argument("target", nargs="?", help="job to publish")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--as-of")
    parser.add_argument("--year")
    parser.add_argument("--month")
    parser.add_argument("--period")
    parser.add_argument("--out", help="write the result as Parquet here (overwrite)")
    parser.add_argument("--root", help="publication folder for 'publish'")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("jobs:", ", ".join(sorted(jobs())))
        print("publish:", ", ".join(sorted(publishers())))
        return 0
    spark = build_session(args.master)
    if args.job == "publish":
        fn = publishers()[args.target]
        version = fn(spark, args.tables, args.root, **_params(fn, args))
        print(version if version is not None else "gates failed; previous publication kept")
        return 0 if version is not None else 1
    fn = jobs()[args.job]
    df = fn(spark, args.tables, **_params(fn, args))
    if args.explain:
        df.explain("formatted")
        return 0
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
