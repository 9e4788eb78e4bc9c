"""The command-line runner: job discovery and writing a result."""

import os

import pytest

from compraflow.__main__ import available_jobs, main


def test_jobs_are_discovered():
    found = available_jobs()
    assert "latest_year_method_spend" in found and "top_item_buyers_amount" in found
    assert not any(name.startswith("read_") or name.endswith("_of") for name in found)


def test_a_job_writes_its_result(spark, data_dir, scratch):
    target = f"{scratch}/spend"
    main(["spend_by_method", os.path.join(data_dir, "sf0.001"), "--output", target])
    written = spark.read.parquet(target)
    assert written.columns == ["method", "total_m"] and written.count() > 0
    with pytest.raises(Exception):
        main(["spend_by_method", os.path.join(data_dir, "sf0.001"), "--output", target])
