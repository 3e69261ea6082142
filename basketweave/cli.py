"""Command-line interface for running jobs. Arguments are derived from each job function's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from basketweave.jobs import (
    baskets,
    graphs,
    loading,
    merging,
    refreshing,
    reviews,
    social,
)
from basketweave.operators.baskets.model import Support
from basketweave.queries.catalog import Query, get_all_queries, run_query
from basketweave.session import build_session
from basketweave.sinks.quarantine import BadInputError
from basketweave.streaming.reviews import ingest_reviews

JOBS = (
    reviews.summarize_reviews,
    reviews.profile_layouts,
    reviews.rank_city_stars,
    baskets.mine_visits,
    baskets.mine_tills,
    baskets.mine_sequences,
    baskets.backtest_rules,
    graphs.find_label_communities,
    graphs.score_edges,
    graphs.find_divisive_communities,
    graphs.build_hierarchy,
    graphs.cut_hierarchy,
    graphs.label_vertices,
    graphs.divide_networks,
    social.trace_communities,
    social.compare_with_clubs,
    social.find_overlapping_communities,
    social.introduce_members,
    social.measure_cohesion,
    social.rank_members,
    loading.load_reviews,
    loading.load_visits,
    loading.load_tills,
    loading.load_edges,
    merging.merge_reviews,
    refreshing.refresh_itemsets,
    ingest_reviews,
    run_query,
)


def support(text: str) -> Support:
    """Parse a minimum support given as a basket count (``15``) or a percentage (``0.5%``)."""
    return (
        Support(share=float(f"{text[:-1]}e-2"))
        if text.endswith("%")
        else Support(int(text))
    )


def query(name: str) -> Query:
    """Look up a query by name, raising an error that lists the available queries if it is unknown."""
    queries = get_all_queries()
    if name not in queries:
        available = "".join(
            f"\n  {query_name}: {query_fn.__doc__}"
            for query_name, query_fn in queries.items()
        )
        raise argparse.ArgumentTypeError(f"{name!r} is none of{available}")
    return queries[name]


ARGUMENT_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "Support | int": support,
    "Query": query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="basketweave")
    parser.add_argument(
        "--master", help="Spark master URL; by default, what spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.annotation == "bool":
                subparser.add_argument(f"--{parameter.name}", action="store_true")
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, type=ARGUMENT_TYPES[parameter.annotation]
                )
            else:
                arg_type = ARGUMENT_TYPES[parameter.annotation]
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    spark = build_session(arguments.pop("master"))
    try:
        job(spark, **arguments)
    except BadInputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
