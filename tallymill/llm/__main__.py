"""Run a text plan over a data folder, and store its result."""

import argparse
from collections.abc import Sequence

from tallymill.llm import plans
from tallymill.session import build_session

PLANS = (
    plans.quality_scores,
    plans.toxicity_scores,
    plans.language_model_scores,
    plans.personal_data_spans,
    plans.exact_duplicates,
    plans.near_duplicate_groups,
    plans.benchmark_leaks,
    plans.packed_pieces,
    plans.token_files,
    plans.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan named in `argv`, which defaults to the command-line arguments."""
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm", description=__doc__
    )
    parser.add_argument("plan", choices=plans_by_name)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds <table>.parquet for each input",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the result as Parquet",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)
    plans_by_name[args.plan](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
