"""Person identity across master records: connected components over shared
SSNs and shared (company, employee) keys, and per-person totals.

Every shared key links its records to the smallest one, so a key shared by very
many records gives one link per record. The links' connected components are
found in few passes however long a chain is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeed.functions.scalars import from_cents, line_hours, to_cents
from payfeed.operators.components import connected_components

KEY = ["company_no", "employee_no"]
AMOUNT = "decimal(20,2)"


def master_links(master: DataFrame) -> DataFrame:
    """(master_id, link) edges: the employee key always, the trimmed SSN when it
    is neither NULL nor empty."""
    ssn = F.trim(F.col("ssn"))
    emp_link = F.concat(F.lit("e:"), F.col("company_no").cast("string"), F.lit(":"),
                        F.col("employee_no").cast("string"))
    ssn_link = F.when(ssn.isNotNull() & (ssn != ""), F.concat(F.lit("s:"), ssn))
    return (master.select("master_id", F.explode(F.array(emp_link, ssn_link)).alias("link"))
            .where(F.col("link").isNotNull()))


def connected_labels(edges: DataFrame) -> DataFrame:
    """(node, label) with label = smallest master_id of its connected component,
    for links (master_id, link) followed to any depth."""
    first = edges.groupBy("link").agg(F.min("master_id").alias("first"))
    found = connected_components(edges.sparkSession, edges.join(first, "link").select("master_id", "first"))
    nodes = edges.select(F.col("master_id").alias("node")).distinct()
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def identity_clusters(master: DataFrame) -> DataFrame:
    labels = connected_labels(master_links(master)).withColumnRenamed("node", "master_id")
    rows = master.select("master_id", "company_no").join(labels, "master_id")
    clusters = (rows.groupBy(F.col("label").alias("cluster_id"))
                .agg(F.count(F.lit(1)).alias("cluster_size"),
                     F.array_sort(F.collect_set("company_no")).alias("companies")))
    return (rows.join(clusters, rows.label == clusters.cluster_id)
            .select("master_id", "cluster_id", "cluster_size", "companies"))


def cluster_of_keys(master: DataFrame) -> DataFrame:
    """(company_no, employee_no, cluster_id), one row per key: rows that share a key are one person."""
    clusters = identity_clusters(master).select("master_id", "cluster_id")
    return (master.select("master_id", *KEY).join(clusters, "master_id")
            .groupBy(*KEY).agg(F.min("cluster_id").alias("cluster_id")))


def person_ytd_totals(master: DataFrame, history: DataFrame, deductions: DataFrame,
                      contribution_codes=(401, 402, 403), loan_codes=(410, 411)) -> DataFrame:
    """Hours and plan money per person (identity cluster) and year; each line
    counts once however many master rows share its key."""
    hist = (history.select(*KEY, F.year("check_date").alias("year"), line_hours().alias("hours")))
    ded = deductions.select(*KEY, F.year("check_date").alias("year"), "ded_no", "ded_amount")
    code, amount = F.col("ded_no"), F.col("ded_amount")
    per_key = (hist.unionByName(ded, allowMissingColumns=True)
               .groupBy(*KEY, "year")
               .agg(F.sum(to_cents("hours")).alias("hours"),
                    F.sum(to_cents(F.when(code.isin(list(contribution_codes)), amount))).alias("contributions"),
                    F.sum(to_cents(F.when(code.isin(list(loan_codes)), amount))).alias("loans")))
    return (per_key.join(cluster_of_keys(master), KEY, "inner")
            .groupBy("cluster_id", "year")
            .agg(*[from_cents(F.coalesce(F.sum(c), F.lit(0)), 20).alias(c)
                   for c in ("hours", "contributions", "loans")]))


def excess_deferrals(master: DataFrame, deductions: DataFrame, annual_limit=19500, codes=(401, 402)) -> DataFrame:
    """People whose deferrals in a calendar year pass the annual limit over all
    companies and duplicate records, with the date on which they passed it.

    Lines are summed per key and date before they meet the clusters, so a
    person has at most a year of dates in the running total."""
    per_date = (deductions.where(F.col("ded_no").isin(list(codes)) & (F.col("employee_no") > 0))
                .groupBy(*KEY, "check_date").agg(F.coalesce(F.sum(to_cents("ded_amount")), F.lit(0)).alias("amount")))
    dates = (per_date.join(cluster_of_keys(master), KEY)
             .groupBy("cluster_id", F.year("check_date").alias("year"), "check_date")
             .agg(F.sum("amount").alias("amount"), F.collect_set("company_no").alias("companies")))
    so_far = F.sum("amount").over(Window.partitionBy("cluster_id", "year").orderBy("check_date"))
    limit = F.lit(annual_limit).cast(AMOUNT)
    total = from_cents(F.sum("amount"), 20)
    return (dates.withColumn("over", from_cents(so_far, 20) > limit)
            .groupBy("cluster_id", "year")
            .agg(total.alias("deferrals"), (total - limit).cast(AMOUNT).alias("excess"),
                 F.min(F.when(F.col("over"), F.col("check_date"))).alias("reached_on"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("companies")))).alias("companies"))
            .where(F.col("excess") > 0))
