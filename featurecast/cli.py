"""Run a job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from featurecast.catalog import JOBS
from featurecast.plans.features import features_from_csv
from featurecast.plans.forecasting import forecast_players
from featurecast.runtime.session import build_session

COMMANDS = {
    "features_from_csv": features_from_csv,
    "forecast_players": forecast_players,
    **JOBS,
}

# argparse options for each supported job parameter.
PARAMETERS = {
    "data_dir": {"help": "folder that holds the input tables"},
    "csv_path": {"help": "a headed CSV file, or a folder of such files"},
    "single_line": {"action": "store_true", "help": "no field holds a line break"},
    "models_dir": {"help": "the folder 'models' of an earlier training run"},
    "tokenizer_dir": {"help": "folder of tokenizer files; by default $TOKENIZER_DIR"},
    "output_dir": {
        "help": "folder for the tables, models and checkpoints that the job stores"
    },
    "files_per_batch": {
        "type": int,
        "help": "most input files in one batch of a stream",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM", "help": "rebuild only these months"},
    "cutoff": {
        "metavar": "TIMESTAMP",
        "help": "take in the snapshots received from this time on",
    },
    "rank_error": {
        "type": float,
        "help": "allowed rank error of percentiles, as a share",
    },
    "threshold": {"type": float, "help": "least similarity that counts, from 0 to 1"},
    "k": {"type": int, "help": "length of each shortlist"},
}


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="featurecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            arg_name = (
                parameter.name
                if is_required
                else f"--{parameter.name.replace('_', '-')}"
            )
            subparser.add_argument(
                arg_name, default=argparse.SUPPRESS, **PARAMETERS[parameter.name]
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("featurecast").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
