"""Run one job: python -m payfeed JOB SOURCE_DIR OUT_DIR [name=value ...].

Weekly feeds (feed_weekly, feed_any_weekday, feed_weekly_corrected,
feed_weekly_as_of) are written as the dated CSV feed under OUT_DIR/period_end=<yyyyMMdd>/;
feed_weekly_backfill and feed_weekly_corrected_backfill write one such
folder per run date and resume after a stop, or with replace=true write all again; feed_encrypted_records needs
key=<64 hex digits> and writes encrypted Parquet records per period;
source_validation writes its quarantine and clean tables;
other jobs write Parquet to OUT_DIR. Parameters are passed as name=value
(dates as yyyy-mm-dd).
"""

from __future__ import annotations

import argparse

from payfeed import jobs
from payfeed.plans import quality, weekly_feed
from payfeed.session import build_session
from payfeed.sinks import feed_files
from payfeed.sources.readers import read_payroll, read_table

FEEDS = {"feed_weekly": jobs.RUN_DATE, "feed_any_weekday": jobs.MOVED_RUN_DATE,
         "feed_weekly_corrected": jobs.RUN_DATE, "feed_weekly_as_of": jobs.RUN_DATE}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m payfeed", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("out_dir")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    params = {k: bytes.fromhex(v) if k == "key" else _value(v) for k, v in params.items()}
    spark = build_session(f"payfeed-{args.job}")
    if args.job in ("feed_weekly_backfill", "feed_weekly_corrected_backfill"):
        p = read_payroll(spark, args.source_dir)
        settings = jobs.feed_settings(params.get("record_type"), params.get("employer_id"))
        corrected = "corrected" in args.job or str(params.get("corrected", "false")).lower() == "true"

        def rows(first, last, runs):
            return weekly_feed.feed_backfill(p.master, p.history, p.deductions, settings, first, last, corrected)

        written = feed_files.write_backfill(spark, rows, args.out_dir, params.get("first_run", jobs.FIRST_RUN),
                                            params.get("last_run", jobs.LAST_RUN), settings,
                                            restart=str(params.get("replace", "false")).lower() != "true")
        print(f"wrote {len(written)} weekly outputs")
        return
    if args.job == "feed_encrypted_records" and "key" not in params:
        parser.error("feed_encrypted_records needs key=<64 hex digits>")
    if args.job == "source_validation":
        p = read_payroll(spark, args.source_dir)
        codes = read_table(spark, args.source_dir, "deduction_codes")
        quality.write_validated(p.master, p.history, p.deductions, codes, args.out_dir).show(100, truncate=False)
        return
    df = getattr(jobs, args.job)(spark, args.source_dir, **params)
    if args.job in FEEDS:
        print(feed_files.write_period_feed(df, args.out_dir, params.get("run_date", FEEDS[args.job])))
    elif args.job == "feed_encrypted_records":
        print(feed_files.write_encrypted_records(df, args.out_dir))
    else:
        df.write.mode("overwrite").parquet(args.out_dir)
        print(args.out_dir)


if __name__ == "__main__":
    main()
