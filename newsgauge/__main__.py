"""Run one job over a folder of tables and write its result.

    python -m newsgauge topic_relevance /data/news /data/out/relevance --master local[8]
    python -m newsgauge --list

On a cluster, submit this file with spark-submit and the package on the path.

The result is written as Parquet to the output path (replacing it).
"""

from __future__ import annotations

import argparse
import inspect

from .plans import archive_jobs, coverage_jobs, pipeline, relevance_jobs, store_jobs, stream_jobs, topic_jobs

MODULES = (relevance_jobs, topic_jobs, archive_jobs, store_jobs, stream_jobs, coverage_jobs, pipeline)


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(prog="newsgauge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    from .session import build_session
    spark = build_session(master=args.master)
    df = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
