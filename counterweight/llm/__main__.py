"""Run a corpus job: ``python -m counterweight.llm JOB DATA_DIR OUTPUT``."""

from counterweight import cli
from counterweight.llm import jobs

if __name__ == "__main__":
    cli.run_job_command(cli.discover_jobs(jobs))
