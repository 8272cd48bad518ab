"""Command-line interface with one subcommand per job. Arguments are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tastemine.jobs import (
    analyses,
    clustering,
    communities,
    itemsets,
    loads,
    means,
    recommenders,
)
from tastemine.scratch import scratch_scope
from tastemine.session import build_session

JOBS = (
    means.movie_gender_means,
    means.genres_gender_means,
    itemsets.frequent_sets,
    recommenders.factor_recommender,
    recommenders.score_pairs,
    recommenders.neighbor_recommender,
    clustering.hierarchical_clustering,
    communities.edge_betweenness,
    communities.community_detection,
    communities.divisive_communities,
    loads.load_ratings,
    loads.load_users,
    loads.load_movies,
    loads.load_points,
    loads.load_holdout_files,
    analyses.analyze,
)

_NUMERIC_TYPES = {"int": int, "float": float}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace contains the ``job`` to run and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="tastemine", description="Run a rating analytics job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and clean up its scratch tables, even on failure."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastemine").setLevel(logging.INFO)
    with scratch_scope():
        options.pop("job")(build_session(), **options)


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required parameters and output folders as positional arguments, and all other parameters as options."""
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type = _NUMERIC_TYPES.get(parameter.annotation, str)
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty or parameter.name.endswith("output"):
            subparser.add_argument(parameter.name, type=arg_type)
        elif parameter.annotation == "bool":
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
