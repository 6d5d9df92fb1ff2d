"""The command-line runner: job names, result and storing jobs."""

import os

from tally import __main__ as cli
from tally.plans import classifier
from conftest import sf_dir


def test_lists_jobs(capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "sentiment_log_run" in names and "nb_accuracy" in names and "tpch_q1" in names
    assert len(names) == len(set(names))


def test_runs_result_and_storing_jobs(spark, scratch_dir):
    folder = sf_dir("0.001")
    shown = cli.run(spark, "nb_accuracy", folder, None).collect()
    assert shown == classifier.nb_accuracy(spark, folder).collect()
    stored = cli.run(spark, "nb_accuracy", folder, os.path.join(scratch_dir, "cli-acc")).collect()
    assert stored == shown
    preds = cli.run(spark, "sentiment_log_run", folder, os.path.join(scratch_dir, "cli-log"))
    assert preds.count() == classifier.nb_predict_log(spark, folder).count()
