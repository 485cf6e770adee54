"""The masked employee master: what must stay, what must change, and what must stay equal."""

import datetime as dt

from payfeed.plans.masking import masked_employee_master, masked_ssns

REPLACED = ("ssn", "last_name", "first_name", "middle_name", "addr1", "addr2", "city", "zip_code", "birth_date")


def _rows(spark, master, secret):
    return {r.master_id: r for r in masked_employee_master(master, secret).collect()}


def test_masked_master(spark, data_dir):
    master = spark.read.parquet(f"{data_dir}/sf0.1/employee_master.parquet")
    before = {r.master_id: r for r in master.collect()}
    after, again, other = (_rows(spark, master.repartition(n), secret) for n, secret in ((3, "one"), (7, "one"), (3, "two")))
    assert after == again and len(after) == len(before) and after[min(after)].__fields__ == master.columns
    for key, old in before.items():
        new = after[key]
        for c in master.columns:
            if c not in REPLACED or old[c] is None or isinstance(old[c], str) and not old[c].strip():
                assert new[c] == old[c]
            elif c == "birth_date":
                assert new[c] != old[c] and new[c].year == old[c].year
            else:
                assert new[c].strip() and new[c].strip().lower() != old[c].strip().lower()
    pairs = {(old.ssn.strip(), after[key].ssn) for key, old in before.items() if old.ssn and old.ssn.strip()}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) and all(len(b) == 9 and b.isdigit() for _, b in pairs)
    assert sum(after[k].ssn == other[k].ssn for k in after if after[k].ssn) < len(pairs) / 100


def test_odd_ssns_and_leap_days(spark):
    # Made-up rows: an SSN with spaces, texts that aren't nine digits, blank ones, and days at a year's ends.
    days = [dt.date(2000, 2, 29), dt.date(1999, 12, 31), dt.date(2001, 1, 1), None, dt.date(2000, 12, 31), dt.date(1970, 7, 1)]
    rows = [(i, ssn, day, " Éa ") for i, (ssn, day) in enumerate(zip(["900000001", " 900000001 ", "x", "", None, "9-1"], days, strict=True))]
    text = ", ".join(f"{c} string" for c in ("first_name", "middle_name", "addr1", "addr2", "city", "zip_code"))
    master = spark.createDataFrame([(*r, *[None] * 6) for r in rows], f"master_id int, ssn string, birth_date date, last_name string, {text}")
    found = _rows(spark, master, "s")
    assert found[0].ssn == found[1].ssn != found[2].ssn != found[5].ssn and found[3].ssn == "" and found[4].ssn is None
    assert all(found[i].birth_date != day and found[i].birth_date.year == day.year for i, day in enumerate(days) if day)
    assert masked_employee_master(master.limit(0), "s").count() == 0


def test_an_ssn_never_masks_itself(spark):
    # Every SSN is replaced by the one it would get, so that each meets its own number.
    first = {r.plain: r.masked for r in masked_ssns(spark.range(300).selectExpr("cast(id as string) as plain"), "s").collect()}
    own = spark.createDataFrame([(m,) for m in first.values()], "plain string")
    for _ in range(3):
        masked = {r.plain: r.masked for r in masked_ssns(own, "s").collect()}
        assert len(set(masked.values())) == 300 and all(a != b for a, b in masked.items())
        own = spark.createDataFrame([(m,) for m in masked.values()], "plain string")
