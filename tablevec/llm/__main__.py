"""Command-line interface: `python -m tablevec.llm <job> --source <tables> [job options]`."""

from tablevec.cli import discover_jobs, main
from tablevec.llm import queries

if __name__ == "__main__":
    jobs = {
        name: job
        for name, job in discover_jobs([queries]).items()
        if not name.startswith("read_")
    }
    main(offered=jobs)
