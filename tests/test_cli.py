"""The command-line runner writes dated feed folders and resumable backfills."""

import os

from payfeed.__main__ import main


def test_cli_writes_feed_and_backfill(spark, data_dir, work_dir):
    source = f"{data_dir}/sf0.001"
    main(["feed_weekly", source, f"{work_dir}/feed", "run_date=2021-08-16"])
    assert os.path.exists(f"{work_dir}/feed/period_end=20210814/_SUCCESS")
    main(["feed_weekly_backfill", source, f"{work_dir}/bf", "first_run=2021-03-01", "last_run=2021-03-15",
          "corrected=true"])
    assert sorted(os.listdir(f"{work_dir}/bf")) == ["period_end=20210227", "period_end=20210306",
                                                    "period_end=20210313"]
    main(["check_hours", source, f"{work_dir}/hours"])
    assert spark.read.parquet(f"{work_dir}/hours").count() > 0
