"""Run one corpus job: ``python -m photolocus.llm JOB --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from photolocus.llm import jobs
from photolocus.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="photolocus.llm", description="Prepare text for training language models."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
