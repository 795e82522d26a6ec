from tunemesh.cli import main
from tunemesh.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
