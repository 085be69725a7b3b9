"""Entry points for the CLI and for schedulers."""

from collections.abc import Sequence

from ritornel.cli.parser import build_parser
from ritornel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    command(build_session(f"ritornel {command.__name__}"), **options)


def scheduled_snapshot(*_trigger_args: object) -> None:
    """Run the snapshot job from ``RITORNEL_LANDING`` into ``RITORNEL_CATALOG``.

    Entry point for schedulers that invoke a callable. Trigger arguments are ignored.
    """
    main(["snapshot"])
