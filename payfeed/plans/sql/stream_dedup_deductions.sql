-- Each distinct deduction line once.
SELECT DISTINCT company_no, employee_no, check_date, ded_no, ded_amount, entered_at FROM deductions
