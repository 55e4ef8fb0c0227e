from panelrank.cli import main
from panelrank.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
