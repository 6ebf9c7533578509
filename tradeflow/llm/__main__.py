"""Run one corpus plan over a data folder: `python -m tradeflow.llm PLAN --data FOLDER --save FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from tradeflow.llm import plans
from tradeflow.session import create_job_session

PLANS = (
    plans.url_verdicts,
    plans.secret_report,
    plans.toxicity_scores,
    plans.exact_copies,
    plans.near_copies,
    plans.repeated_passages,
    plans.similar_vectors,
    plans.source_mix,
    plans.packed_sequences,
    plans.token_checksums,
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, storing the selected plan function in `plan`."""
    parser = argparse.ArgumentParser(prog="tradeflow.llm")
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        help_text = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            plan.__name__, help=help_text.splitlines()[0], description=help_text
        )
        subparser.add_argument(
            "--data", required=True, help="a folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(plan=plan)
    return parser.parse_args(argv)


if __name__ == "__main__":
    args = parse_arguments()
    with create_job_session(f"tradeflow {args.plan.__name__}") as spark:
        args.plan(spark, args.data).write.parquet(args.save)
