"""Test running corpus jobs from the CLI."""

from chipledger import llm
from chipledger.cli import main
from chipledger.jobs import find_jobs


def test_cli_runs_corpus_job(spark, small_dir, capsys):
    jobs = find_jobs(llm)
    assert len(jobs) == 13
    main(["count_tokens", small_dir, "--show", "1"], jobs)
    assert "n_tokens" in capsys.readouterr().out
