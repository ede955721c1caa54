"""Run one named job and write its result as Parquet.

    python -m graphtables JOB DATA_DIR OUT_DIR [--master local[8]]

``DATA_DIR`` holds the service's tables (``people.parquet``, ``follows.parquet``, ...).  Without
``--master`` the job joins the session that the environment provides (for example under
``spark-submit``), whose settings, including ``spark.checkpoint.dir``, come from the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import (cohesion, events, follow_graph, invites, labeled, learning, neighbourhood, part_sequence, paths,
                    ranking, streams, text_exports)

JOB_MODULES = [follow_graph, ranking, paths, invites, text_exports, events, labeled, part_sequence,
               neighbourhood, cohesion, streams, learning]


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m graphtables", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] or yarn")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if args.master and args.master.startswith("local"):
        from .session import local_session

        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "8"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    elif args.master:
        spark = SparkSession.builder.master(args.master).getOrCreate()
    else:
        spark = SparkSession.builder.getOrCreate()
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
