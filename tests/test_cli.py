import os

import pytest

from crashlens.__main__ import main
from crashlens.plans import report as R


def test_cli_runs_a_selection_from_parquet(spark, sf0001, scratch_dir):
    assert main(["report", "--tables", sf0001, "--out", f"{scratch_dir}/out", "--select", "4, 7"]) == 0
    assert sorted(os.listdir(f"{scratch_dir}/out")) == ["analysis_7", "single_value_answers"]
    assert [r.analysis_no for r in R.read_sheet(spark, f"{scratch_dir}/out").collect()] == [4]


def test_cli_rejects_a_bad_selection_before_writing(scratch_dir):
    with pytest.raises(SystemExit):
        main(["report", "--tables", "unused", "--out", f"{scratch_dir}/out", "--select", "3,11"])
    assert not os.path.exists(f"{scratch_dir}/out")
