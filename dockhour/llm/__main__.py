"""Run one corpus job: ``python -m dockhour.llm JOB --data DIR --out DIR``."""

from dockhour.__main__ import main
from dockhour.jobs import all_jobs
from dockhour.llm import jobs

if __name__ == "__main__":
    main(jobs=all_jobs([jobs]))
