"""Run a text job from the command line: ``python -m featurecast.llm JOB DATA_DIR``."""

from featurecast.cli import main
from featurecast.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
