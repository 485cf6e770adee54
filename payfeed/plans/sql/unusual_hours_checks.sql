-- Checks more than 5 median absolute deviations from the employee's median check.
WITH x AS (SELECT company_no, employee_no, check_date, CAST(coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS DOUBLE) AS hours
           FROM pay_history GROUP BY company_no, employee_no, check_date),
md AS (SELECT company_no, employee_no, quantile_cont(hours, 0.5) AS median FROM x GROUP BY company_no, employee_no),
mad AS (SELECT x.company_no, x.employee_no, quantile_cont(abs(x.hours - md.median), 0.5) AS mad
        FROM x JOIN md USING (company_no, employee_no) GROUP BY x.company_no, x.employee_no)
SELECT x.company_no, x.employee_no, x.check_date, x.hours, md.median, mad.mad
FROM x JOIN md USING (company_no, employee_no) JOIN mad USING (company_no, employee_no)
WHERE mad.mad > 0 AND abs(x.hours - md.median) > 5 * mad.mad
