"""Command line: run one job, or a gated quality run over a layer.

    python -m lakecheck list
    python -m lakecheck run <job> --raw-dir DIR [--out DIR] [--rows N]
    python -m lakecheck validate --raw-dir DIR [--layer bronze] [--run-id ID] [--out DIR] [--fail-on-critical]

``validate`` saves the run to the history and the score table before it decides;
with ``--fail-on-critical`` the exit status is 1 when any critical check failed.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from lakecheck.session import OUTPUT_DIR_KEY, build_session


def _session(out: str | None):
    conf = {OUTPUT_DIR_KEY: out} if out else {}
    spark = build_session("lakecheck", **conf)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def main(argv: list[str] | None = None) -> int:
    from lakecheck.jobs import JOBS

    parser = argparse.ArgumentParser(prog="lakecheck", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the bundled jobs")
    run = sub.add_parser("run", help="run one job and print its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--raw-dir", required=True, help="folder with the raw tables (<table>.parquet)")
    run.add_argument("--out", help="root folder for layers, history and reports")
    run.add_argument("--rows", type=int, default=50, help="rows to print")
    val = sub.add_parser("validate", help="quality run over one layer with history, scores and gate")
    val.add_argument("--raw-dir", required=True)
    val.add_argument("--layer", default="bronze")
    val.add_argument("--run-id")
    val.add_argument("--out")
    val.add_argument("--fail-on-critical", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = _session(args.out)
    if args.command == "run":
        JOBS[args.job](spark, args.raw_dir).show(args.rows, truncate=False)
        return 0

    from lakecheck.plans.runs import failure_list, validate_layer_run

    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="milliseconds")
    outcome = validate_layer_run(spark, args.raw_dir, args.layer, args.run_id, now, args.out)
    outcome.scores.show(truncate=False)
    failure_list(outcome.results).show(100, truncate=False)
    print(f"blocked: {outcome.blocked}")
    return 1 if (args.fail_on_critical and outcome.blocked) else 0


if __name__ == "__main__":
    sys.exit(main())
