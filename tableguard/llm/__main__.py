from tableguard.cli import main
from tableguard.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
