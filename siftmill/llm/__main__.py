"""Run a corpus job: ``python -m siftmill.llm JOB --data FOLDER [options]``."""

from siftmill.catalog import discover_jobs
from siftmill.cli import main
from siftmill.llm import jobs

main(jobs=discover_jobs(jobs))
