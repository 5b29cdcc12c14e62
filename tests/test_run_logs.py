"""Run folders as plain files, with columns in any order. The logs are made up for the test."""

from __future__ import annotations

from pairlab.sources.run_logs import read_run_folders


def test_plain_run_folders(spark, tmp_path):
    logs = {
        ("a+b %41.x", "cv0", "training.log"): "epoch,loss,val_loss\n0,0.5,nan\n1,0.25,\n1,0.25,nan\n",
        ("a+b %41.x", "cv0", "krs_history.csv"): "lr,epoch,loss\r\n0.1,1,2.0\r\n,2,1e-3\r\n",
        ("é run", "12", "training.log"): "epoch,mean_absolute_error\n",
        ("é run", "12", "notes.txt"): "epoch,loss\n1,1\n",
    }
    for (run, fold, name), text in logs.items():
        (tmp_path / run / fold).mkdir(parents=True, exist_ok=True)
        (tmp_path / run / fold / name).write_text(text, newline="")
    got = {tuple(r) for r in read_run_folders(spark, str(tmp_path)).collect()}
    assert got == {("a+b %41.x", 0, "training.log", 1, 0.5, None, None, None, None),
                   ("a+b %41.x", 0, "training.log", 2, 0.25, None, None, None, None),
                   ("a+b %41.x", 0, "krs_history.csv", 1, 2.0, None, None, None, 0.1),
                   ("a+b %41.x", 0, "krs_history.csv", 2, 0.001, None, None, None, None)}
