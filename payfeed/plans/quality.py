"""Data-quality and audit jobs over the payroll extracts: the rule checks the
feed relies on, lines no feed can carry, lines it carries wrongly, and lines
posted too late for the run that should have reported them.

Matching against master keys uses aggregated key sets (one row per key) and
anti or left joins, which AQE may broadcast when small and can split when a key
is skewed; line-level data is pre-aggregated per key or check before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeed.functions.calendar import hours_after_midnight, reporting_run, utc_date, utc_midnight
from payfeed.functions.scalars import from_cents, line_hours, to_cents
from payfeed.settings import FeedSettings

KEY = ["company_no", "employee_no"]
AMOUNT = "decimal(20,2)"


def master_keys(master: DataFrame) -> DataFrame:
    """Distinct (company, employee) keys of the master."""
    return master.groupBy(*KEY).agg(F.count(F.lit(1)).alias("master_rows"))


# ---- validation -------------------------------------------------------------------

VALIDATION_RULES = [
    ("employee_master", "bad_ssn"), ("employee_master", "duplicate_employee"),
    ("pay_history", "null_hours"), ("pay_history", "no_master"),
    ("deductions", "null_amount"), ("deductions", "unknown_code"), ("deductions", "no_master"),
]
LINE_RULES = VALIDATION_RULES[2:]


def _fired(rules: list[tuple[str, object]]):
    """Array of the names of the rules whose condition holds."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def flag_master(master: DataFrame) -> DataFrame:
    keys = master_keys(master)
    ssn = F.trim(F.col("ssn"))
    return (master.join(keys, KEY, "left")
            .withColumn("rules", _fired([
                ("bad_ssn", F.col("ssn").isNull() | ~ssn.rlike("^[0-9]{9}$")),
                ("duplicate_employee", F.col("master_rows") > 1)]))
            .drop("master_rows"))


BROADCAST_KEYS = 1_000_000


def mark_no_master(lines: DataFrame, master: DataFrame, most_keys: int = BROADCAST_KEYS) -> DataFrame:
    """`lines` (not a stream) with `no_master`, true where the master lacks their key or the key is null.

    Distinct keys are compared with the master first. Up to `most_keys` missing ones are
    broadcast, so no line moves, whatever share of them one account holds; more are joined by a shuffle."""
    missing = lines.select(*KEY).distinct().join(master_keys(master), KEY, "left_anti")
    few = missing.limit(most_keys + 1).count() <= most_keys
    missing = missing.select(*[F.col(c).alias(f"missing_{c}") for c in KEY], F.lit(True).alias("is_missing"))
    same_key = [F.col(c).eqNullSafe(F.col(f"missing_{c}")) for c in KEY]
    return (lines.join(F.broadcast(missing) if few else missing, same_key, "left")
            .select(*lines.columns, F.col("is_missing").isNotNull().alias("no_master")))


def flag_history(history: DataFrame, master: DataFrame) -> DataFrame:
    return (mark_no_master(history, master)
            .withColumn("rules", _fired([("null_hours", line_hours().isNull()), ("no_master", F.col("no_master"))]))
            .drop("no_master"))


def flag_deductions(deductions: DataFrame, master: DataFrame, codes: DataFrame) -> DataFrame:
    known = codes.groupBy("ded_no").agg(F.lit(True).alias("known_code"))
    return (mark_no_master(deductions, master).join(known, "ded_no", "left")
            .withColumn("rules", _fired([
                ("null_amount", F.col("ded_amount").isNull()),
                ("unknown_code", F.col("known_code").isNull()),
                ("no_master", F.col("no_master"))]))
            .select(*deductions.columns, "rules"))


def quarantine_rows(flagged: DataFrame, table_name: str) -> DataFrame:
    """One row per (offending row, rule): table, rule and the row as JSON."""
    data = [c for c in flagged.columns if c != "rules"]
    return (flagged.where(F.size("rules") > 0)
            .select(F.lit(table_name).alias("table_name"), F.explode("rules").alias("rule"),
                    F.to_json(F.struct(*data)).alias("record")))


def rule_counts(quarantine: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """bad_rows per (table, rule), 0 for rules that no row breaks."""
    spark = quarantine.sparkSession
    catalogue = spark.createDataFrame(rules, "table_name string, rule string")
    counts = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    return (catalogue.join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows")))


def source_validation(master: DataFrame, history: DataFrame, deductions: DataFrame, codes: DataFrame) -> DataFrame:
    """bad_rows per (table, rule). Lines are counted per key before they meet the
    master or the codes, so an account with many lines is one row in every shuffle."""
    keys = master_keys(master).select(*KEY, F.lit(True).alias("has_master"))
    known = codes.groupBy("ded_no").agg(F.lit(True).alias("known_code"))
    lines, bad = F.count(F.lit(1)).alias("lines"), lambda cond: F.count_if(cond).alias("bad")
    total = lambda cond, c="lines": F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0))
    no_master, always = F.col("has_master").isNull(), F.lit(True)
    ssn_ok = F.coalesce(F.trim("ssn").rlike("^[0-9]{9}$"), F.lit(False))
    shared = (F.col("lines") > 1) & F.col("company_no").isNotNull() & F.col("employee_no").isNotNull()
    counted = [
        ("employee_master", master.groupBy(*KEY).agg(lines, bad(~ssn_ok)),
         {"bad_ssn": total(always, "bad"), "duplicate_employee": total(shared)}),
        ("pay_history", history.groupBy(*KEY).agg(lines, bad(line_hours().isNull())).join(keys, KEY, "left"),
         {"null_hours": total(always, "bad"), "no_master": total(no_master)}),
        ("deductions", deductions.groupBy(*KEY, "ded_no").agg(lines, bad(F.col("ded_amount").isNull()))
         .join(keys, KEY, "left").join(known, "ded_no", "left"),
         {"null_amount": total(always, "bad"), "unknown_code": total(F.col("known_code").isNull()), "no_master": total(no_master)}),
    ]
    parts = [per_key.agg(F.array(*[F.struct(F.lit(rule).alias("rule"), n.cast("long").alias("bad_rows")) for rule, n in rules.items()]).alias("r"))
             .select(F.lit(table).alias("table_name"), F.inline("r")) for table, per_key, rules in counted]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_validated(master: DataFrame, history: DataFrame, deductions: DataFrame, codes: DataFrame,
                    out_dir: str) -> DataFrame:
    """Write the quarantine table and the rule-clean rows of each extract under
    `out_dir` (quarantine/, clean/<table>/), then return the rule counts read
    back from the written quarantine."""
    flagged = {
        "employee_master": flag_master(master),
        "pay_history": flag_history(history, master),
        "deductions": flag_deductions(deductions, master, codes),
    }
    quarantine = None
    for name, df in flagged.items():
        q = quarantine_rows(df, name)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    quarantine.write.mode("overwrite").partitionBy("table_name").parquet(f"{out_dir}/quarantine")
    for name, df in flagged.items():
        df.where(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
    written = quarantine.sparkSession.read.parquet(f"{out_dir}/quarantine")
    return rule_counts(written, VALIDATION_RULES)


# ---- duplicates and unmatched lines --------------------------------------------------

def duplicate_payroll_lines(history: DataFrame, deductions: DataFrame) -> DataFrame:
    """Rows occurring at least twice with every column equal (NULLs equal)."""
    hist = (history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).withColumn("source", F.lit("pay_history")))
    ded = (deductions.groupBy(*deductions.columns).agg(F.count(F.lit(1)).alias("copies"))
           .where(F.col("copies") >= 2).withColumn("source", F.lit("deductions")))
    cols = ["source", "company_no", "employee_no", "check_date", "reg_hours", "ovt_hours", "oth_hours", "ded_no",
            "ded_amount", "entered_at", "copies"]
    return hist.unionByName(ded, allowMissingColumns=True).select(*cols)


def unmatched_master_rows(master: DataFrame, history: DataFrame, deductions: DataFrame) -> DataFrame:
    """Lines whose (company, employee) matches no master record."""
    keys = master_keys(master).select(*KEY)
    hist = (history.groupBy(*KEY, "check_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(line_hours()).alias("hours"))
            .join(keys, KEY, "left_anti")
            .groupBy(*KEY)
            .agg(F.sum("n").alias("lines"), F.min("check_date").alias("first_date"),
                 F.max("check_date").alias("last_date"),
                 F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(18,2)").alias("hours"))
            .withColumn("source", F.lit("pay_history")).withColumn("amount", F.lit(None).cast(AMOUNT)))
    ded = (deductions.groupBy(*KEY, "check_date")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("ded_amount").alias("amount"))
           .join(keys, KEY, "left_anti")
           .groupBy(*KEY)
           .agg(F.sum("n").alias("lines"), F.min("check_date").alias("first_date"),
                F.max("check_date").alias("last_date"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("amount"))
           .withColumn("source", F.lit("deductions")).withColumn("hours", F.lit(None).cast("decimal(18,2)")))
    cols = ["source", *KEY, "lines", "first_date", "last_date", "hours", "amount"]
    return hist.select(*cols).unionByName(ded.select(*cols))


def orphan_deductions(history: DataFrame, deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    """Plan deductions on dates where the same company and employee has no pay
    history line."""
    paid = history.groupBy(*KEY, "check_date").agg(F.count(F.lit(1)).alias("n")).select(*KEY, "check_date")
    return (deductions
            .where(F.col("company_no").isin(list(settings.companies))
                   & F.col("ded_no").isin(list(settings.feed_codes)))
            .groupBy(*KEY, "check_date", "ded_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("ded_amount").cast(AMOUNT).alias("amount"))
            .join(paid, [*KEY, "check_date"], "left_anti"))


def cross_company_matches(master: DataFrame, history: DataFrame, deductions: DataFrame,
                          settings: FeedSettings) -> DataFrame:
    """Deductions of another company that the as-written join attaches to a plan
    master through a shared employee number."""
    masters = master.where(F.col("company_no").isin(list(settings.companies))).select(
        "master_id", *KEY, F.trim("ssn").alias("ssn"))
    paid = history.groupBy(*KEY, "check_date").agg(F.count(F.lit(1)).alias("n")).drop("n")
    foreign = (deductions.where(F.col("ded_no").isin(list(settings.feed_codes)))
               .groupBy(F.col("company_no").alias("ded_company_no"), "employee_no", "check_date")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("ded_amount").alias("amount")))
    other_ssn = (master.where(F.trim("ssn").isNotNull())
                 .groupBy(F.col("company_no").alias("ded_company_no"), "employee_no",
                          F.trim("ssn").alias("other_ssn"))
                 .agg(F.lit(True).alias("same_ssn")))
    rows = (masters.join(paid, KEY, "inner")
            .join(foreign, ["employee_no", "check_date"], "inner")
            .where(F.col("ded_company_no") != F.col("company_no")))
    return (rows.join(other_ssn, (rows.ded_company_no == other_ssn.ded_company_no)
                      & (rows.employee_no == other_ssn.employee_no) & (rows.ssn == other_ssn.other_ssn), "left")
            .select("master_id", "check_date", rows.ded_company_no, "lines",
                    F.col("amount").cast(AMOUNT).alias("amount"),
                    F.coalesce(F.col("same_ssn"), F.lit(False)).alias("same_ssn")))


def never_reported_checks(history: DataFrame, deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    """Check dates that no Monday run reports, with what they carry."""
    comps = list(settings.companies)
    unreported = reporting_run(F.col("check_date"), settings.lag_days, settings.window_days).isNull()
    hist = (history.where(F.col("company_no").isin(comps) & unreported)
            .groupBy("company_no", "check_date")
            .agg(F.count(F.lit(1)).alias("history_lines"), F.countDistinct("employee_no").alias("employees"),
                 F.sum(line_hours()).cast("decimal(18,2)").alias("hours")))
    code, amount = F.col("ded_no"), F.col("ded_amount")
    money = (deductions.where(F.col("company_no").isin(comps) & code.isin(list(settings.feed_codes)) & unreported)
             .groupBy("company_no", "check_date")
             .agg(F.sum(F.when(code.isin(list(settings.contribution_codes)), amount)).alias("cont_amount"),
                  F.sum(F.when(code.isin(list(settings.loan_codes)), amount)).alias("loan_pmt")))
    in_window_weekday = reporting_run(F.col("check_date"), settings.lag_days, settings.window_days,
                                      same_year=False).isNotNull()
    return (hist.join(money, ["company_no", "check_date"], "left")
            .select("company_no", "check_date",
                    F.when(in_window_weekday, F.lit("year_boundary")).otherwise(F.lit("sunday_or_monday"))
                    .alias("reason"),
                    F.date_format("check_date", "EEEE").alias("weekday"), "history_lines", "employees", "hours",
                    F.coalesce(F.col("cont_amount"), F.lit(0)).cast(AMOUNT).alias("cont_amount"),
                    F.coalesce(F.col("loan_pmt"), F.lit(0)).cast(AMOUNT).alias("loan_pmt")))


def duplicate_employee_keys(master: DataFrame) -> DataFrame:
    """Master records sharing (company, employee) or a trimmed SSN with another."""
    ssn = F.trim(F.col("ssn"))
    emp = (master.groupBy(*KEY)
           .agg(F.array_sort(F.collect_set("master_id")).alias("ids"),
                F.array_sort(F.collect_set("company_no")).alias("companies"))
           .withColumn("issue", F.lit("same_employee_key")))
    by_ssn = (master.where(ssn.isNotNull() & (ssn != ""))
              .groupBy(ssn.alias("ssn_key"))
              .agg(F.array_sort(F.collect_set("master_id")).alias("ids"),
                   F.array_sort(F.collect_set("company_no")).alias("companies"))
              .withColumn("issue", F.lit("same_ssn")))
    groups = (emp.select("issue", "ids", "companies").unionByName(by_ssn.select("issue", "ids", "companies"))
              .where(F.size("ids") > 1))
    return groups.select(F.explode("ids").alias("master_id"), "issue", "ids", "companies").select(
        "master_id", "issue", F.array_remove("ids", F.col("master_id")).alias("others"), "companies")


def master_date_anomalies(master: DataFrame) -> DataFrame:
    hire, term, birth, status = F.col("hire_date"), F.col("term_date"), F.col("birth_date"), F.col("status_code")
    rules = [
        ("missing_hire_date", hire.isNull()),
        ("term_before_hire", term < hire),
        ("birth_after_hire", birth >= hire),
        ("active_with_term_date", (status == "A") & term.isNotNull()),
        ("inactive_without_term_date", (status == "I") & term.isNull()),
    ]
    fired = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]),
                     lambda x: x.isNotNull())
    return master.select("master_id", F.explode(fired).alias("rule"), *KEY, "birth_date", "hire_date",
                         "term_date", "adj_hire_date")


def suspense_account_activity(history: DataFrame, deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    """Activity on employee numbers zero or below (the payroll suspense account)."""
    late = F.col("entered_at") > utc_midnight(F.col("check_date")) + F.expr("INTERVAL 168 HOURS")
    hist = (history.where(F.col("employee_no") <= 0)
            .select(*KEY, "check_date", F.lit(1).alias("h"), line_hours().alias("hours"),
                    F.when(late, F.lit(1)).alias("late")))
    ded = (deductions.where(F.col("employee_no") <= 0)
           .select(*KEY, "check_date", F.lit(1).alias("d"), "ded_no", "ded_amount", F.when(late, F.lit(1)).alias("late")))
    code, amount = F.col("ded_no"), F.col("ded_amount")
    listed = list(settings.feed_codes)
    return (hist.unionByName(ded, allowMissingColumns=True)
            .groupBy(*KEY, "check_date")
            .agg(F.count("h").alias("history_lines"), F.count("d").alias("deduction_lines"),
                 F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(18,2)").alias("hours"),
                 F.coalesce(F.sum(F.when(code.isin(list(settings.contribution_codes)), amount)), F.lit(0))
                 .cast(AMOUNT).alias("cont_amount"),
                 F.coalesce(F.sum(F.when(code.isin(list(settings.loan_codes)), amount)), F.lit(0))
                 .cast(AMOUNT).alias("loan_pmt"),
                 F.coalesce(F.sum(F.when(code.isNotNull() & ~code.isin(listed), amount)), F.lit(0))
                 .cast(AMOUNT).alias("other_amount"),
                 F.count("late").alias("late_lines")))


# ---- late postings -----------------------------------------------------------------

LATE_COLUMNS = ["source", "company_no", "employee_no", "check_date", "ded_no", "ded_amount", "hours", "entered_at",
                "run_date", "days_late"]


def late_rows(lines: DataFrame, source: str, settings: FeedSettings) -> DataFrame:
    """In-scope lines of one table posted on or after the run that should have
    reported them. Works on batch and streaming DataFrames alike."""
    run = reporting_run(F.col("check_date"), settings.lag_days, settings.window_days)
    scope = F.col("company_no").isin(list(settings.companies))
    if source == "deductions":
        scope = scope & F.col("ded_no").isin(list(settings.feed_codes))
        extra = [F.col("ded_no"), F.col("ded_amount"), F.lit(None).cast("decimal(11,2)").alias("hours")]
    else:
        extra = [F.lit(None).cast("int").alias("ded_no"), F.lit(None).cast("decimal(10,2)").alias("ded_amount"),
                 line_hours().cast("decimal(11,2)").alias("hours")]
    return (lines.where(scope).withColumn("run_date", run)
            .where(F.col("run_date").isNotNull() & (F.col("entered_at") >= utc_midnight(F.col("run_date"))))
            .select(F.lit(source).alias("source"), *KEY, "check_date", *extra, "entered_at", "run_date",
                    F.datediff(utc_date(F.col("entered_at")), F.col("run_date")).alias("days_late")))


def late_payroll_rows(history: DataFrame, deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    return late_rows(history, "pay_history", settings).unionByName(late_rows(deductions, "deductions", settings))


def entry_lag_profile(history: DataFrame, deductions: DataFrame) -> DataFrame:
    """Posting lag (hours after 00:00 UTC of the check date) per table, company
    and month."""
    def profile(df: DataFrame, source: str) -> DataFrame:
        lag = hours_after_midnight(F.col("entered_at"), F.col("check_date"))
        return (df.select("company_no", F.trunc("check_date", "month").alias("month"), lag.alias("lag"))
                .groupBy("company_no", "month")
                .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("lag") > 72, F.lit(1))).alias("late_lines"),
                     F.max("lag").alias("max_lag_hours"), F.avg("lag").alias("mean_lag_hours"))
                .select(F.lit(source).alias("source"), "company_no", "month", "lines", "late_lines",
                        "max_lag_hours", "mean_lag_hours"))
    return profile(history, "pay_history").unionByName(profile(deductions, "deductions"))


def terminated_with_activity(master: DataFrame, history: DataFrame, deductions: DataFrame,
                             settings: FeedSettings) -> DataFrame:
    """Terminated plan masters with pay or plan deductions dated after the
    termination date. Lines of both extracts are counted per employee and date
    before they meet the master."""
    in_plan = F.col("company_no").isin(list(settings.companies))
    terminated = master.where(in_plan & F.col("term_date").isNotNull()).select("master_id", *KEY, "term_date")
    hist = history.where(in_plan).select(*KEY, "check_date", F.lit(1).alias("h"))
    ded = (deductions.where(in_plan & F.col("ded_no").isin(list(settings.feed_codes)))
           .select(*KEY, "check_date", F.lit(1).alias("d"), to_cents("ded_amount").alias("cents")))
    per_date = (hist.unionByName(ded, allowMissingColumns=True).groupBy(*KEY, "check_date")
                .agg(F.count("h").alias("h"), F.count("d").alias("d"), F.sum("cents").alias("cents")))
    return (terminated.join(per_date, KEY).where(F.col("check_date") > F.col("term_date"))
            .groupBy("master_id", *KEY, "term_date")
            .agg(F.sum("h").alias("history_lines"), F.sum("d").alias("deduction_lines"),
                 from_cents(F.coalesce(F.sum("cents"), F.lit(0)), 20).alias("amount"),
                 F.max("check_date").alias("last_date")))


# ---- reconciliation -----------------------------------------------------------------

def plan_deductions(deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    """Plan deduction lines with the run that should report them and whether they were posted too late for it."""
    run = reporting_run(F.col("check_date"), settings.lag_days, settings.window_days)
    scope = F.col("company_no").isin(list(settings.companies)) & F.col("ded_no").isin(list(settings.feed_codes))
    return deductions.where(scope).withColumn("run_date", run).withColumn(
        "late", F.coalesce(F.col("entered_at") >= utc_midnight(F.col("run_date")), F.lit(False)))


def with_outcome(rows: DataFrame, master: DataFrame, history: DataFrame, settings: FeedSettings) -> DataFrame:
    """`rows` (of `plan_deductions`, or counts of them) with `outcome`: sent, or the first reason why not."""
    keys = master_keys(master).select(*KEY, F.lit(True).alias("has_master"))
    run = reporting_run(F.col("check_date"), settings.lag_days, settings.window_days)
    paid = (history.where(F.col("company_no").isin(list(settings.companies)) & (F.col("entered_at") < utc_midnight(run)))
            .groupBy(*KEY, "check_date").agg(F.lit(True).alias("has_hours")))
    outcome = (F.when(F.col("has_master").isNull(), "no_master").when(F.col("run_date").isNull(), "no_run")
               .when(F.col("late"), "late").when(F.col("has_hours").isNull(), "no_hours").otherwise("sent"))
    return (rows.join(paid, [*KEY, "check_date"], "left").join(keys, KEY, "left")
            .withColumn("outcome", outcome).drop("has_master", "has_hours"))


def unsent_deductions(master: DataFrame, history: DataFrame, deductions: DataFrame,
                      settings: FeedSettings) -> DataFrame:
    """Every plan deduction line that no weekly run could send, with the reason."""
    lines = with_outcome(plan_deductions(deductions, settings), master, history, settings)
    return lines.where("outcome <> 'sent'").select(*deductions.columns, "run_date", "outcome")


def plan_money_reconciliation(master: DataFrame, history: DataFrame, deductions: DataFrame,
                              settings: FeedSettings) -> DataFrame:
    """Plan deduction lines and money per company, month and outcome. Lines are
    summed per employee and date before the joins, and each counts once."""
    cents = lambda codes: F.sum(F.when(F.col("ded_no").isin(list(codes)), to_cents("ded_amount")))
    checks = (plan_deductions(deductions, settings).groupBy(*KEY, "check_date", "run_date", "late")
              .agg(F.count(F.lit(1)).alias("lines"), cents(settings.contribution_codes).alias("contributions"),
                   cents(settings.loan_codes).alias("loans")))
    total = lambda c: from_cents(F.coalesce(F.sum(c), F.lit(0)), 20).alias(c)
    return (with_outcome(checks, master, history, settings)
            .groupBy("company_no", F.trunc("check_date", "month").alias("month"), "outcome")
            .agg(F.sum("lines").alias("lines"), total("contributions"), total("loans")))
