"""Reference SQL (DuckDB dialect) stating what the sales jobs return.

The CSV rules are spelled out with regular expressions: a field is either a
double-quoted section (doubled quotes inside) or a run of non-commas.
"""

from __future__ import annotations

from starforge.jobs.registry_sql import BOUND_CTE, CURRENT_CTE, MAKE_MODEL_KEY_SQL, lenient_int_sql, standard_name_sql, surrogate_key_sql
from starforge.functions.dates import ENGLISH_MONTHS, FRENCH_MONTHS

_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def _unquote(f: str) -> str:
    return (
        f"(CASE WHEN {f} = '' THEN NULL "
        f"WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END)"
    )


def month_label_sql(x: str) -> str:
    en = "[" + ", ".join(f"'{m}'" for m in ENGLISH_MONTHS) + "]"
    fr = "[" + ", ".join(f"'{m}'" for m in FRENCH_MONTHS) + "]"
    t = f"lower(trim({x}))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[a-z]{{3}} [0-9]{{4}}') "
        f"AND list_position({en}, regexp_extract({t}, '^([a-z]{{3}})', 1)) IS NOT NULL "
        f"THEN make_date(CAST(regexp_extract({t}, '([0-9]{{4}})$', 1) AS INTEGER), "
        f"list_position({en}, regexp_extract({t}, '^([a-z]{{3}})', 1)), 1) "
        f"WHEN regexp_full_match({t}, '\\pL+-[0-9]{{2}}') "
        f"AND list_position({fr}, regexp_extract({t}, '^(\\pL+)-', 1)) IS NOT NULL "
        f"THEN make_date(2000 + CAST(regexp_extract({t}, '-([0-9]{{2}})$', 1) AS INTEGER), "
        f"list_position({fr}, regexp_extract({t}, '^(\\pL+)-', 1)), 1) END)"
    )


LINES_CTE = f"""lines AS (
  SELECT file_name, line_no, line AS raw_line,
         regexp_replace(line, '\\r$', '') AS text
  FROM sales_csv_lines
), data AS (
  SELECT *, regexp_extract_all(text, '{_FIELD}', 1) AS fields FROM lines WHERE line_no <> 1 AND text <> ''
), parsed AS (
  SELECT file_name, line_no, raw_line, len(fields) AS field_count,
         {_unquote('fields[1]')} AS make, {_unquote('fields[2]')} AS model, {_unquote('fields[3]')} AS logo,
         {_unquote('fields[4]')} AS date, {_unquote('fields[5]')} AS sales
  FROM data
)"""

LATEST_CTE = f"""{LINES_CTE},
valid AS (
  SELECT file_name, line_no, upper(trim(make)) AS make, model, {month_label_sql('date')} AS month_date,
         {lenient_int_sql('sales')} AS sales, regexp_extract(file_name, '([0-9]{{14}})', 1) AS stamp
  FROM parsed
  WHERE {month_label_sql('date')} IS NOT NULL AND trim(make) IS NOT NULL AND trim(make) <> ''
    AND lower(trim(make)) <> 'total'
), latest AS (
  SELECT make, model, month_date, sales, file_name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY make, model, month_date
                                 ORDER BY stamp DESC, file_name DESC, line_no DESC) AS rn FROM valid) WHERE rn = 1
), monthly AS (
  SELECT make, month_date, coalesce(sum(sales), 0)::BIGINT AS units,
         count(DISTINCT CASE WHEN sales IS NOT NULL THEN model END) AS models
  FROM latest GROUP BY make, month_date
)"""

UNPIVOT_CTE = """wide_long AS (
  SELECT make, model, logo,
         make_date(CAST(substr(month_column, 2, 4) AS INTEGER), CAST(substr(month_column, 7, 2) AS INTEGER), 1) AS date,
         cell
  FROM sales_wide UNPIVOT INCLUDE NULLS (cell FOR month_column IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
)"""

READ_SALES_CSV_SQL = f"WITH {LINES_CTE} SELECT file_name, line_no, make, model, logo, date, sales FROM parsed"

PARSE_MONTH_LABELS_SQL = f"""WITH {LINES_CTE}
SELECT DISTINCT date AS label, {month_label_sql('date')} AS month_date FROM parsed WHERE date IS NOT NULL"""

LATEST_RESTATED_SALES_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

SALES_CSV_QUARANTINE_SQL = f"""WITH {LINES_CTE},
r AS (
  SELECT file_name, line_no, raw_line,
         CASE WHEN field_count <> 5 THEN 'field_count'
              WHEN trim(make) IS NULL OR trim(make) = '' THEN 'missing_make'
              WHEN {month_label_sql('date')} IS NULL THEN 'bad_label'
              WHEN sales IS NOT NULL AND {lenient_int_sql('sales')} IS NULL THEN 'bad_sales' END AS reason
  FROM parsed
)
SELECT file_name, line_no, reason, raw_line AS line FROM r WHERE reason IS NOT NULL"""

MONTHLY_SALES_BY_MAKE_SQL = f"WITH {LATEST_CTE} SELECT * FROM monthly"

UNPIVOT_MONTHLY_SALES_SQL = f"""WITH {UNPIVOT_CTE}
SELECT make, model, logo, date, {lenient_int_sql('cell')} AS sales FROM wide_long"""

SALES_WIDE_LONG_RECONCILE_SQL = f"""WITH {LATEST_CTE}, {UNPIVOT_CTE},
w AS (
  SELECT upper(trim(make)) AS make, model, date AS month_date, max({lenient_int_sql('cell')}) AS wide_sales
  FROM wide_long WHERE make IS NOT NULL AND model IS NOT NULL AND upper(trim(make)) <> 'TOTAL'
  GROUP BY 1, 2, 3
)
SELECT coalesce(w.make, c.make) AS make, coalesce(w.model, c.model) AS model,
       coalesce(w.month_date, c.month_date) AS month_date,
       CASE WHEN c.make IS NULL THEN 'only_wide' WHEN w.make IS NULL THEN 'only_csv' ELSE 'different' END AS status,
       w.wide_sales, c.sales AS csv_sales
FROM w FULL OUTER JOIN latest c ON w.make = c.make AND w.model = c.model AND w.month_date = c.month_date
WHERE c.make IS NULL OR w.make IS NULL OR w.wide_sales IS DISTINCT FROM c.sales"""

SALES_YOY_GROWTH_SQL = f"""WITH {LATEST_CTE}
SELECT m.make, m.month_date, m.units, p.units AS units_prev_year,
       CASE WHEN p.units <> 0 THEN m.units / p.units - 1 END AS growth
FROM monthly m LEFT JOIN monthly p ON p.make = m.make AND p.month_date = m.month_date - INTERVAL 12 MONTH"""

SALES_ROLLING_3M_SQL = f"""WITH {LATEST_CTE}
SELECT a.make, a.model, a.month_date, coalesce(sum(b.sales), 0)::BIGINT AS units_3m, CAST(count(*) AS INTEGER) AS months_3m
FROM latest a JOIN latest b ON a.make = b.make AND a.model = b.model
 AND b.month_date BETWEEN a.month_date - INTERVAL 2 MONTH AND a.month_date
GROUP BY a.make, a.model, a.month_date"""

QUARTERLY_SALES_BY_MAKE_SQL = f"""WITH {LATEST_CTE}
SELECT make, CAST(year(month_date) AS INTEGER) AS year, CAST(quarter(month_date) AS INTEGER) AS quarter,
       sum(units)::BIGINT AS units, count(*) AS months
FROM monthly WHERE month_date BETWEEN DATE '2012-01-01' AND DATE '2019-12-31' GROUP BY 1, 2, 3"""

SALES_BY_YEAR_PIVOT_SQL = f"""WITH {LATEST_CTE}
SELECT make, {", ".join(f"sum(CASE WHEN year(month_date) = {y} THEN units END)::BIGINT AS units_{y}" for y in range(2012, 2020))}
FROM monthly GROUP BY make"""

TOP_MODELS_PER_YEAR_SQL = f"""WITH {LATEST_CTE},
u AS (SELECT CAST(year(month_date) AS INTEGER) AS year, make, model, coalesce(sum(sales), 0)::BIGINT AS units
      FROM latest GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY units DESC) AS INTEGER) AS rank FROM u)
SELECT year, make, model, units, rank FROM r WHERE rank <= 5"""

SALES_VS_REGISTRATIONS_BY_MAKE_SQL = f"""WITH {CURRENT_CTE}, {UNPIVOT_CTE},
sold AS (SELECT upper(trim(make)) AS make, coalesce(sum({lenient_int_sql('cell')}), 0)::BIGINT AS units_sold
         FROM wide_long WHERE upper(trim(make)) <> 'TOTAL' GROUP BY 1),
reg AS (SELECT upper(trim(make)) AS make, count(*) AS vehicles FROM cur WHERE make IS NOT NULL GROUP BY 1)
SELECT coalesce(s.make, r.make) AS make, s.units_sold, coalesce(r.vehicles, 0)::BIGINT AS vehicles,
       CASE WHEN s.units_sold <> 0 THEN coalesce(r.vehicles, 0) / s.units_sold END AS ratio
FROM sold s FULL OUTER JOIN reg r ON s.make = r.make"""

BUILD_SALES_STAR_SQL = f"""WITH {LATEST_CTE}
SELECT {MAKE_MODEL_KEY_SQL} AS make_model_key, CAST(strftime(month_date, '%Y%m%d') AS INTEGER) AS date_key, sales
FROM latest"""

INGEST_SALES_FILES_SQL = f"""WITH {LINES_CTE}
SELECT file_name, make, model, logo, date, sales FROM parsed"""

CONFORM_MAKE_MODELS_SQL = f"""WITH {BOUND_CTE}, {LINES_CTE},
named AS (
  SELECT 'registrations' AS source, make, model FROM bound
  UNION ALL SELECT 'sales_csv', make, model FROM parsed
  UNION ALL SELECT 'sales_wide', make, model FROM sales_wide
), spelled AS (
  SELECT source, make, model, {standard_name_sql('make')} AS make_std, {standard_name_sql('model')} AS model_std, count(*) AS rows
  FROM named GROUP BY source, make, model
)
SELECT source, make, model, make_std, model_std, {surrogate_key_sql('make_std', 'model_std')} AS make_model_key,
       bool_or(source = 'registrations') OVER same AND bool_or(source <> 'registrations') OVER same AS shared, rows
FROM spelled WHERE make_std NOT IN ('', 'TOTAL') WINDOW same AS (PARTITION BY make_std, model_std)"""
