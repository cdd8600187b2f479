"""``python -m demandtide.llm`` runs a corpus job."""

from demandtide.catalog import discover_jobs
from demandtide.cli import main
from demandtide.llm import jobs

if __name__ == "__main__":
    main(available=discover_jobs([jobs]))
