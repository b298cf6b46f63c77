"""Command-line runner: ``python -m trendlines JOB --tables DIR --out DIR``.

Runs one job over a folder of landed tables and writes its outputs under
``--out``: the files that the job itself leaves (ranking CSV folders, text reports,
entity, edge and vertex tables, quarantines) or else its result as parquet.
"""

from __future__ import annotations

import argparse

from trendlines.plans import drivers, feed, graphs, hashtags, history, posts, published, reconcile, updates, users
from trendlines.session import get_session, use_utc
from trendlines.streaming import jobs as stream_jobs


def all_jobs():
    """Every job by name; one that writes its own files comes before the plain query of its name."""
    jobs = {}
    for module in (drivers, feed, graphs, hashtags, history, posts, reconcile, updates, users, stream_jobs, published):
        for name, value in vars(module).items():
            code = getattr(value, "__code__", None)
            if (code and not name.startswith("_") and code.co_varnames[:2] == ("spark", "folder") and code.co_argcount in (2, 3)
                    and value.__module__ == module.__name__):
                jobs[name] = value
    return jobs


def main() -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="trendlines")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder of landed parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args()
    spark = get_session(f"trendlines-{args.job}")
    use_utc(spark)
    if jobs[args.job].__module__ == published.__name__:
        jobs[args.job](spark, args.tables, args.out)
    elif args.job.startswith("stream_"):
        # The tables and the checkpoint stay in the output folder, so the next call continues.
        jobs[args.job](spark, args.tables, f"{args.out}/stream").write.mode("overwrite").parquet(f"{args.out}/result")
    else:
        jobs[args.job](spark, args.tables).write.parquet(f"{args.out}/result")
    spark.stop()


if __name__ == "__main__":
    main()
