"""Run one job from the command line.

    python -m tarmac flights.two_leg_avg_delay /data/tables --show 20
    python -m tarmac text.top_words /data/tables --output /data/out/top_words

The job is ``<module>.<function>`` of ``tarmac.plans``, called with the session and the
folder of input tables. The result is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from tarmac.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module.function in tarmac.plans, e.g. flights.monthly_avg_delay")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"tarmac.plans.{module_name}"), func_name)
    spark = build_session(app=f"tarmac {args.job}", master=args.master)
    result = job(spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
