"""Command line: run one job over a data folder and write its result.

    python -m quietwire list
    python -m quietwire run moderate_batch --data /path/to/logs --output /path/to/out
    python -m quietwire moderate --messages IN --block-log B --term-log T \\
        --output OUT --rejects REJ --checkpoint CKPT [--fail-fast]
    python -m quietwire serve --messages IN --block-log B --term-log T \\
        --output OUT --rejects REJ --checkpoint CKPT --every "10 seconds"
    python -m quietwire serve-kafka --bootstrap HOST:PORT --messages TOPIC --block-log TOPIC \\
        --term-log TOPIC --output TOPIC --rejects TOPIC --checkpoint CKPT

``--data`` is a folder with ``message_log.parquet``, ``block_log.parquet``
and ``term_log.parquet``.  ``run`` writes Parquet; ``moderate`` is the batch
moderation job with quarantine; ``serve`` runs the moderation stream until
stopped, ``serve-kafka`` the same on Kafka topics.  Without ``--rejects`` the latter
stops at the first undecodable record.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quietwire.plans import (
    graphs,
    insights,
    log_checks,
    masking_checks,
    moderation,
    repairs,
    replay,
    reports,
    rule_tables,
    sketches,
)
from quietwire.streaming import moderation as stream_moderation
from quietwire.streaming import rule_tables as stream_rules
from quietwire.streaming import topics
from quietwire.streaming import traffic as stream_traffic

JOB_MODULES = (moderation, repairs, replay, rule_tables, reports, log_checks, graphs, sketches, insights, masking_checks,
               stream_moderation, stream_rules, stream_traffic)
JOB_SUFFIX = "_job"


def jobs() -> dict:
    """Every public ``name(spark, data_dir)`` job, by name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "data_dir"):
                continue
            if code.co_argcount - len(fn.__defaults__ or ()) != 2:
                continue
            found[name[: -len(JOB_SUFFIX)] if name.endswith(JOB_SUFFIX) else name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quietwire")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--output", required=True)
    for cmd in ("moderate", "serve"):
        p = sub.add_parser(cmd)
        p.add_argument("--messages", required=True)
        p.add_argument("--block-log", required=True)
        p.add_argument("--term-log", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--rejects")
        p.add_argument("--checkpoint", required=cmd == "serve")
        p.add_argument("--fail-fast", action="store_true")
        if cmd == "serve":
            p.add_argument("--every", default="10 seconds")
    kafka = sub.add_parser("serve-kafka")
    for name in ("bootstrap", "messages", "block-log", "term-log", "output", "checkpoint"):
        kafka.add_argument(f"--{name}", required=True)
    kafka.add_argument("--rejects")
    kafka.add_argument("--every", default="10 seconds")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"quietwire-{args.cmd}").getOrCreate()
    if args.cmd == "run":
        jobs()[args.job](spark, args.data).write.mode("overwrite").parquet(args.output)
    elif args.cmd == "moderate":
        taps = moderation.run_moderation(spark, args.messages, args.block_log, args.term_log, args.output,
                                         args.rejects, on_error="fail" if args.fail_fast else "quarantine")
        print(taps)
    elif args.cmd == "serve-kafka":
        topics.serve_kafka(spark, args.bootstrap, args.messages, args.block_log, args.term_log, args.output,
                           args.checkpoint, args.rejects, args.every).awaitTermination()
    else:
        query = stream_moderation.run_moderation_stream(
            spark, args.messages, args.block_log, args.term_log, args.output, args.checkpoint,
            rejects=args.rejects, on_error="fail" if args.fail_fast else "quarantine",
            available_now=False, processing_time=args.every)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
