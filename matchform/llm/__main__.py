"""Command line: ``python -m matchform.llm <job> --data-dir FOLDER --save-to FOLDER``."""

import argparse
from collections.abc import Sequence

from matchform.llm import jobs
from matchform.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet to a new directory."""
    parser = argparse.ArgumentParser(prog="matchform.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in jobs.__all__:
        job_parser = subparsers.add_parser(name, help=getattr(jobs, name).__doc__)
        job_parser.add_argument("--data-dir", required=True)
        job_parser.add_argument("--save-to", required=True)
    args = parser.parse_args(argv)
    getattr(jobs, args.job)(build_session(), args.data_dir).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
