"""payfeed: a PySpark engine for payroll and retirement-plan reporting.

From an employee master, per-check pay history and per-check deduction lines it
computes plan contributions, loan repayments, eligibility and period,
year-to-date and trailing-year hours, writes them as a weekly fixed-layout feed
(CSV or per-record encrypted), and provides the audit, reconciliation and
streaming jobs around that feed. Every job is a lazy DataFrame plan built from
built-in Spark functions; `payfeed.jobs` holds the runnable entry points.
"""

__version__ = "0.1.0"
