import re
from pathlib import Path

import pytest

from quakesift.cli import main
from quakesift.jobs import JOBS


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        all(name in help_text for name in JOBS) and "Run the whole study" in help_text
    )


def test_jobs_doc_matches_job_registry():
    jobs_doc = Path(__file__).parents[1].joinpath("JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)
