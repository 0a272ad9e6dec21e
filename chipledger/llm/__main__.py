"""`python -m chipledger.llm JOB DATA`: run one of the corpus jobs."""

from chipledger import llm
from chipledger.cli import main
from chipledger.jobs import find_jobs

if __name__ == "__main__":
    main(jobs=find_jobs(llm))
