"""Command-line interface with one subcommand per job. Exits with a non-zero status on failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from cabyield.cli import jobs, questions
from cabyield.cli.options import CommandRegistry, EmptyFileError
from cabyield.functions.months import InvalidMonthError
from cabyield.models.additive import ModelNotTrainedError
from cabyield.operators.quality import QualityError
from cabyield.plans.runs import MonthBehindWatermarkError
from cabyield.sources.tables import PathConflictError, MissingTableError
from cabyield.sources.zone_lookup import MalformedLookupError

log = logging.getLogger("cabyield")

# Errors with self-explanatory messages. Any other exception is a bug and propagates with its traceback.
EXPECTED_ERRORS = (
    AnalysisException,
    MonthBehindWatermarkError,
    MalformedLookupError,
    EmptyFileError,
    PathConflictError,
    InvalidMonthError,
    MissingTableError,
    QualityError,
    ModelNotTrainedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(
        prog="cabyield", description="Trip-earnings analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for that many cores",
    )
    commands = CommandRegistry(parser)
    jobs.register(commands)
    questions.register(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except EXPECTED_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0
