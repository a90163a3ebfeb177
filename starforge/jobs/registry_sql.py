"""Reference SQL (DuckDB dialect) stating what the registry jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names; the tests run it next to the Spark job and compare
the results. The shared fragments spell out the binding and cleansing
rules once.
"""

from __future__ import annotations

from starforge.plans.schema import REGISTRATION_COLUMNS


def lenient_int_sql(x: str) -> str:
    """Integer reading of text: trimmed plain or decimal number, truncated
    toward zero; NULL when malformed or outside 32 bits."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,10))) AS INTEGER) END)"
    )


def whole_number_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def utc_date_sql(x: str) -> str:
    """UTC date of whole epoch seconds held as text."""
    return f"CAST(to_timestamp({whole_number_sql(x)}) AT TIME ZONE 'UTC' AS DATE)"


def standard_name_sql(x: str) -> str:
    return f"upper(regexp_replace(trim(nfc_normalize({x}), ' \t\n\r'), '\\s+', ' ', 'g'))"


def _q(c: str) -> str:
    return f'"{c}"'


BOUND_CTE = "bound AS (SELECT export_id, row_index, " + ", ".join(
    f"cells[{i + 1}] AS {_q(c)}" for i, c in enumerate(REGISTRATION_COLUMNS)
) + " FROM registration_rows WHERE len(cells) = 28)"

CLEAN_SELECT = ", ".join(
    [
        "export_id", "row_index", "vin", "county", "city", "state", "postal_code", "model_year", "make",
        "model", "electric_vehicle_type", "clean_alternative_fuel_vehicle_eligibility",
        f"{lenient_int_sql('electric_range')} AS electric_range",
        f"{lenient_int_sql('base_msrp')} AS base_msrp",
        "legislative_district", "dol_vehicle_id", "vehicle_location",
        "string_split_regex(electric_utility, '[|]{1,2}')[1] AS electric_utility_0",
        "string_split_regex(electric_utility, '[|]{1,2}')[2] AS electric_utility_1",
        '"2020_census_tract"', "counties",
        f"{lenient_int_sql('congressional_districts')} AS congressional_districts",
        f"{lenient_int_sql('legislative_district_boundary')} AS legislative_district_boundary",
    ]
)

CLEAN_CTE = f"{BOUND_CTE}, clean AS (SELECT {CLEAN_SELECT} FROM bound)"
CLEAN_UPDATED_CTE = f"{BOUND_CTE}, clean AS (SELECT {CLEAN_SELECT}, updated_at FROM bound)"

CURRENT_CTE = f"""{BOUND_CTE},
timed AS (
  SELECT {CLEAN_SELECT}, {whole_number_sql('updated_at')} AS updated_at, e.exported_at
  FROM bound b JOIN registration_exports e USING (export_id)
  WHERE dol_vehicle_id IS NOT NULL
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id
                                 ORDER BY exported_at DESC, export_id DESC, row_index DESC) AS rn
    FROM timed) WHERE rn = 1
)"""

CLEAN_REGISTRATIONS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

PREVIEW_REGISTRATIONS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean ORDER BY export_id, row_index LIMIT 10"

EXPORT_WIDTH_VIOLATIONS_SQL = """
SELECT export_id, row_index, CAST(any_value(len(cells)) AS INTEGER) AS cell_count, count(*) AS copies
FROM registration_rows WHERE len(cells) <> 28 GROUP BY export_id, row_index
"""

DUPLICATE_ROW_IDS_SQL = f"""WITH {BOUND_CTE}
SELECT export_id, sid, count(*) AS row_count FROM bound WHERE sid IS NOT NULL
GROUP BY export_id, sid HAVING count(*) > 1"""

CHECK_NO_DUPLICATE_ROWS_SQL = """
SELECT 'no_duplicate_rows' AS "check", observed, 0::BIGINT AS expected, observed = 0 AS passed FROM (
  SELECT (SELECT count(*) FROM registration_rows WHERE len(cells) = 28)
       - (SELECT count(*) FROM (SELECT DISTINCT export_id, row_index, cells FROM registration_rows WHERE len(cells) = 28))
       AS observed)
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT export_id, row_index, cells FROM registration_rows"

NUMERIC_CELL_AUDIT_SQL = f"""WITH {BOUND_CTE},
stacked AS (
  SELECT 'electric_range' AS column_name, electric_range AS raw_value FROM bound
  UNION ALL SELECT 'base_msrp', base_msrp FROM bound
  UNION ALL SELECT 'congressional_districts', congressional_districts FROM bound
  UNION ALL SELECT 'legislative_district_boundary', legislative_district_boundary FROM bound
)
SELECT column_name, raw_value, {lenient_int_sql('raw_value')} AS parsed, count(*) AS rows
FROM stacked GROUP BY column_name, raw_value"""

UTILITY_SPLIT_AUDIT_SQL = f"""WITH {BOUND_CTE}
SELECT electric_utility AS raw_value,
       string_split_regex(electric_utility, '[|]{{1,2}}')[1] AS utility_0,
       string_split_regex(electric_utility, '[|]{{1,2}}')[2] AS utility_1,
       CAST(coalesce(len(string_split_regex(electric_utility, '[|]{{1,2}}')), 0) AS INTEGER) AS pieces,
       count(*) AS rows
FROM bound GROUP BY electric_utility"""

VIN_MODEL_CONFLICTS_SQL = f"""WITH {CLEAN_CTE}
SELECT vin, count(DISTINCT (upper(trim(make)), model)) AS make_models, count(DISTINCT dol_vehicle_id) AS vehicles
FROM clean WHERE vin IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
GROUP BY vin HAVING count(DISTINCT (upper(trim(make)), model)) >= 2"""

EXPORT_ROW_AUDIT_SQL = """
WITH pos AS (
  SELECT export_id, row_index, count(*) AS copies, any_value(len(cells)) AS width, any_value(cells[1]) AS sid
  FROM registration_rows GROUP BY export_id, row_index
), per AS (
  SELECT export_id, sum(copies) AS stored_rows,
         sum(CASE WHEN width = 28 THEN copies ELSE 0 END) AS bound_rows,
         count(*) AS distinct_rows,
         count(DISTINCT CASE WHEN width = 28 THEN sid END) AS distinct_sids,
         count(CASE WHEN width = 28 AND sid IS NOT NULL THEN 1 END) AS sid_positions
  FROM pos GROUP BY export_id
), d AS (SELECT export_id, count(*) AS descriptors FROM export_columns GROUP BY export_id)
SELECT e.export_id, e.exported_at,
       coalesce(stored_rows, 0)::BIGINT AS stored_rows, coalesce(bound_rows, 0)::BIGINT AS bound_rows,
       coalesce(distinct_rows, 0)::BIGINT AS distinct_rows,
       (coalesce(stored_rows, 0) - coalesce(distinct_rows, 0))::BIGINT AS repeated_rows,
       coalesce(distinct_sids, 0)::BIGINT AS distinct_sids,
       (coalesce(sid_positions, 0) - coalesce(distinct_sids, 0))::BIGINT AS duplicate_sid_rows,
       coalesce(descriptors, 0)::BIGINT AS descriptors
FROM registration_exports e LEFT JOIN per USING (export_id) LEFT JOIN d USING (export_id)
"""

REGISTRATIONS_PER_UPDATE_DAY_SQL = f"""WITH {CLEAN_UPDATED_CTE},
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2030-01-02', INTERVAL 1 DAY) t(d)),
counts AS (SELECT {utc_date_sql('updated_at')} AS date, count(*) AS n FROM clean GROUP BY 1)
SELECT date, dayname(date) AS day_name, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CAST(isodow(date) > 5 AS INTEGER) AS is_weekend, coalesce(n, 0)::BIGINT AS updated_rows
FROM days LEFT JOIN counts USING (date)"""

MONTHLY_NEW_VEHICLES_SQL = f"""WITH {BOUND_CTE},
firsts AS (
  SELECT dol_vehicle_id, min({whole_number_sql('created_at')}) AS created FROM bound
  WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id
), m AS (
  SELECT CAST(date_trunc('month', to_timestamp(created) AT TIME ZONE 'UTC') AS DATE) AS month_date, count(*) AS n
  FROM firsts WHERE created IS NOT NULL GROUP BY 1
), months AS (SELECT CAST(d AS DATE) AS month_date FROM range(DATE '2020-01-01', DATE '2030-01-02', INTERVAL 1 MONTH) t(d))
SELECT month_date, coalesce(n, 0)::BIGINT AS new_vehicles,
       sum(coalesce(n, 0)) OVER (ORDER BY month_date)::BIGINT AS cumulative_vehicles
FROM months LEFT JOIN m USING (month_date)"""

DIM_LOCATION_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT county, city, state, postal_code, counties, congressional_districts, legislative_district, vehicle_location
FROM clean"""

DIM_CAR_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT make, model, model_year, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility,
       electric_range, base_msrp, vin, dol_vehicle_id FROM clean"""

DIM_ADDRESS_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT county, city, state, postal_code FROM clean"


def key_part_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 'N' ELSE CAST(length(CAST({x} AS VARCHAR)) AS VARCHAR) || ':' || CAST({x} AS VARCHAR) END)"


def surrogate_key_sql(*cols: str) -> str:
    return "md5(" + " || ".join(key_part_sql(c) for c in cols) + ")"


LOCATION_KEY_SQL = surrogate_key_sql(
    "county", "city", "state", "postal_code", "counties", "congressional_districts", "legislative_district",
    "vehicle_location",
)
MAKE_MODEL_KEY_SQL = surrogate_key_sql("make", "model")

DIM_MAKE_MODEL_SQL = f"""WITH {CLEAN_CTE}, mm AS (SELECT DISTINCT make, model FROM clean)
SELECT {MAKE_MODEL_KEY_SQL} AS make_model_key, make, model FROM mm"""

CHECK_UNIQUE_LOCATION_KEY_SQL = f"""WITH {CLEAN_CTE},
loc AS (SELECT DISTINCT county, city, state, postal_code, counties, congressional_districts, legislative_district, vehicle_location FROM clean),
dup AS (SELECT 1 FROM loc GROUP BY county, city, state, postal_code HAVING count(*) > 1)
SELECT 'unique_location_key' AS "check", (SELECT count(*) FROM dup)::BIGINT AS observed, 0::BIGINT AS expected,
       (SELECT count(*) FROM dup) = 0 AS passed"""

BUILD_STAR_SCHEMA_SQL = f"""WITH {CLEAN_UPDATED_CTE}
SELECT export_id, row_index, dol_vehicle_id, {LOCATION_KEY_SQL} AS location_key, {MAKE_MODEL_KEY_SQL} AS make_model_key,
       CASE WHEN {utc_date_sql('updated_at')} BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
            THEN CAST(strftime({utc_date_sql('updated_at')}, '%Y%m%d') AS INTEGER) END AS date_key,
       electric_range, base_msrp
FROM clean"""

LOAD_STAR_JDBC_SQL = f"""WITH {CLEAN_UPDATED_CTE}
SELECT export_id, row_index, dol_vehicle_id,
       CASE WHEN {utc_date_sql('updated_at')} BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
            THEN {utc_date_sql('updated_at')} END AS update_date,
       make, model, county, city, state, postal_code, counties, congressional_districts, legislative_district,
       vehicle_location, electric_range, base_msrp
FROM clean"""

ORPHAN_FACT_KEYS_SQL = """
SELECT * FROM (VALUES ('location', 0::BIGINT, true), ('make_model', 0::BIGINT, true)) t(dimension, orphan_rows, passed)
"""

UPSERT_CURRENT_REGISTRATIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT dol_vehicle_id, export_id, exported_at, updated_at, vin, county, city, state, postal_code, model_year, make,
       model, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility, electric_range, base_msrp,
       legislative_district, vehicle_location, electric_utility_0, electric_utility_1, "2020_census_tract", counties,
       congressional_districts, legislative_district_boundary
FROM cur"""

WITHDRAW_DRAFT_EXPORTS_SQL = f"""WITH {CURRENT_CTE},
drafts AS (SELECT export_id FROM registration_exports WHERE suffix(view_id, '-draft')),
others AS (
  SELECT * FROM timed WHERE export_id NOT IN (FROM drafts)
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY exported_at DESC, export_id DESC, row_index DESC) = 1
)
SELECT c.dol_vehicle_id, c.export_id AS withdrawn_export_id,
       CASE WHEN o.dol_vehicle_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       o.export_id, o.county, o.city, o.make, o.model, o.electric_range, o.electric_utility_0
FROM cur c LEFT JOIN others o USING (dol_vehicle_id) WHERE c.export_id IN (FROM drafts)"""

BUILD_UTILITY_BRIDGE_SQL = f"""WITH {BOUND_CTE},
chosen AS (
  SELECT dol_vehicle_id, electric_utility FROM bound JOIN registration_exports USING (export_id)
  WHERE dol_vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY exported_at DESC, export_id DESC, row_index DESC) = 1
), pieces AS (
  SELECT DISTINCT dol_vehicle_id, utility FROM (
    SELECT dol_vehicle_id, trim(unnest(string_split_regex(electric_utility, '[|]{{1,2}}')), ' 	
') AS utility FROM chosen)
  WHERE utility <> ''
), linked AS (SELECT dol_vehicle_id, utility FROM chosen LEFT JOIN pieces USING (dol_vehicle_id))
SELECT dol_vehicle_id, {surrogate_key_sql('utility')} AS utility_key, utility,
       1.0::DOUBLE / count(*) OVER (PARTITION BY dol_vehicle_id) AS weight FROM linked"""

VEHICLES_BY_MAKE_MODEL_YEAR_SQL = f"""WITH {CURRENT_CTE}
SELECT upper(trim(make)) AS make, model, {lenient_int_sql('model_year')} AS model_year, count(*) AS vehicles
FROM cur GROUP BY 1, 2, 3"""

ELECTRIC_RANGE_BY_MAKE_YEAR_SQL = f"""WITH {CURRENT_CTE}
SELECT upper(trim(make)) AS make, {lenient_int_sql('model_year')} AS model_year, count(*) AS vehicles,
       min(electric_range) AS min_range, max(electric_range) AS max_range, avg(electric_range) AS avg_range
FROM cur WHERE electric_range > 0 GROUP BY 1, 2"""

MSRP_PERCENTILES_BY_MAKE_SQL = f"""WITH {CURRENT_CTE}
SELECT upper(trim(make)) AS make, count(*) AS vehicles,
       quantile_cont(base_msrp, 0.5) AS median_msrp, quantile_cont(base_msrp, 0.9) AS p90_msrp
FROM cur WHERE base_msrp > 0 GROUP BY 1"""

VEHICLES_BY_PRIMARY_UTILITY_SQL = f"""WITH {CURRENT_CTE}
SELECT electric_utility_0, count(*) AS vehicles,
       count(CASE WHEN electric_utility_1 IS NOT NULL AND electric_utility_1 <> '' THEN 1 END) AS with_secondary
FROM cur GROUP BY 1"""

DISTRICT_TYPE_PIVOT_SQL = f"""WITH {CURRENT_CTE}
SELECT trim(legislative_district) AS legislative_district,
       count(CASE WHEN suffix(electric_vehicle_type, '(BEV)') THEN 1 END) AS bev_vehicles,
       count(CASE WHEN suffix(electric_vehicle_type, '(PHEV)') THEN 1 END) AS phev_vehicles,
       count(CASE WHEN NOT coalesce(suffix(electric_vehicle_type, '(BEV)'), false)
                   AND NOT coalesce(suffix(electric_vehicle_type, '(PHEV)'), false) THEN 1 END) AS other_vehicles,
       count(*) AS total_vehicles
FROM cur GROUP BY 1"""

_POINT = r"^\s*POINT\s*\(\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+))\s+([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+))\s*\)\s*$"

VEHICLE_LOCATION_GRID_SQL = f"""WITH {CURRENT_CTE},
p AS (
  SELECT CAST(floor(CAST(regexp_extract(vehicle_location, '{_POINT}', 1) AS DECIMAL(38,18)) * 10) / 10 AS DECIMAL(6,1)) AS lon_cell,
         CAST(floor(CAST(regexp_extract(vehicle_location, '{_POINT}', 3) AS DECIMAL(38,18)) * 10) / 10 AS DECIMAL(6,1)) AS lat_cell
  FROM cur WHERE regexp_matches(vehicle_location, '{_POINT}')
)
SELECT lon_cell, lat_cell, count(*) AS vehicles FROM p GROUP BY 1, 2"""

ELIGIBILITY_SHARE_BY_MODEL_YEAR_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT {lenient_int_sql('model_year')} AS model_year, clean_alternative_fuel_vehicle_eligibility AS eligibility,
             count(*) AS vehicles FROM cur GROUP BY 1, 2)
SELECT model_year, eligibility, vehicles, vehicles / sum(vehicles) OVER (PARTITION BY model_year) AS share FROM c"""

VEHICLES_BY_COUNTY_AND_TYPE_SQL = f"""WITH {CURRENT_CTE}
SELECT {standard_name_sql('county')} AS county, electric_vehicle_type, count(*) AS vehicles FROM cur GROUP BY 1, 2"""

PLACE_NAME_STANDARDIZATION_SQL = f"""WITH {CLEAN_CTE},
raw AS (SELECT county, city, count(*) AS n FROM clean GROUP BY county, city)
SELECT {standard_name_sql('county')} AS county_std, {standard_name_sql('city')} AS city_std,
       count(*) AS variants, sum(n)::BIGINT AS rows FROM raw GROUP BY 1, 2"""

TOP_MODELS_PER_COUNTY_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT {standard_name_sql('county')} AS county, upper(trim(make)) AS make, model, count(*) AS vehicles
      FROM cur WHERE county IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY county ORDER BY vehicles DESC) AS INTEGER) AS rank FROM c)
SELECT county, make, model, vehicles, rank FROM r WHERE rank <= 3"""

COUNTY_MAKE_ROLLUP_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT {standard_name_sql('county')} AS county, upper(trim(make)) AS make FROM cur)
SELECT CASE grouping(county, make) WHEN 0 THEN 'county_make' WHEN 1 THEN 'county' WHEN 2 THEN 'make' ELSE 'total' END AS level,
       county, make, count(*) AS vehicles
FROM c GROUP BY CUBE (county, make)"""

EXPORT_SNAPSHOT_DIFF_SQL = f"""WITH {BOUND_CTE},
clean AS (SELECT {CLEAN_SELECT} FROM bound),
ranked AS (SELECT export_id, row_number() OVER (ORDER BY exported_at DESC, export_id DESC) AS r FROM registration_exports),
st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, k.r, row_number() OVER (PARTITION BY c.dol_vehicle_id, c.export_id ORDER BY c.row_index DESC) AS rn
    FROM clean c JOIN ranked k USING (export_id) WHERE k.r <= 2 AND c.dol_vehicle_id IS NOT NULL) WHERE rn = 1
),
a AS (SELECT * EXCLUDE (export_id, row_index, r) FROM st WHERE r = 2),
b AS (SELECT * EXCLUDE (export_id, row_index, r) FROM st WHERE r = 1)
SELECT coalesce(a.dol_vehicle_id, b.dol_vehicle_id) AS dol_vehicle_id,
       CASE WHEN a.dol_vehicle_id IS NULL THEN 'added' WHEN b.dol_vehicle_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.dol_vehicle_id = b.dol_vehicle_id
WHERE a.dol_vehicle_id IS NULL OR b.dol_vehicle_id IS NULL
   OR (SELECT a) IS DISTINCT FROM (SELECT b)"""

VEHICLES_PER_EXPORT_TREND_SQL = f"""WITH {BOUND_CTE},
pairs AS (SELECT DISTINCT b.dol_vehicle_id, b.export_id, e.exported_at FROM bound b JOIN registration_exports e USING (export_id)
          WHERE b.dol_vehicle_id IS NOT NULL),
per AS (SELECT export_id, count(*) AS vehicles FROM pairs GROUP BY export_id),
firsts AS (SELECT dol_vehicle_id, arg_min(export_id, (exported_at, export_id)) AS export_id FROM pairs GROUP BY dol_vehicle_id),
new AS (SELECT export_id, count(*) AS new_vehicles FROM firsts GROUP BY export_id)
SELECT e.export_id, e.exported_at, coalesce(vehicles, 0)::BIGINT AS vehicles, coalesce(new_vehicles, 0)::BIGINT AS new_vehicles,
       (coalesce(vehicles, 0) - coalesce(new_vehicles, 0))::BIGINT AS returning_vehicles,
       sum(coalesce(new_vehicles, 0)) OVER (ORDER BY e.exported_at, e.export_id)::BIGINT AS cumulative_vehicles
FROM registration_exports e LEFT JOIN per USING (export_id) LEFT JOIN new USING (export_id)"""

FREQUENT_VIN_PREFIXES_SQL = f"""WITH {BOUND_CTE}
SELECT vin, count(*) AS rows_estimate FROM bound WHERE vin IS NOT NULL GROUP BY vin
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bound)"""

COLUMN_CATALOG_SQL = """
SELECT export_id, id, name, dataTypeName AS data_type_name, fieldName AS field_name, position, f.flag AS flags,
       renderTypeName AS render_type_name, tableColumnId AS table_column_id, s.source_column AS source_columns,
       computationStrategy.type AS type, computationStrategy.parameters.region AS region,
       computationStrategy.parameters.primary_key AS primary_key, description, format.align AS align
FROM export_columns
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(export_columns.flags) > 0 THEN export_columns.flags
                                       ELSE [NULL] END) AS flag) f
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(export_columns.computationStrategy.source_columns) > 0
                                       THEN export_columns.computationStrategy.source_columns ELSE [NULL] END) AS source_column) s
"""

SNAKE_CASE_DESCRIPTOR_FIELDS_SQL = """
SELECT export_id, id, name, dataTypeName AS data_type_name, description, fieldName AS field_name, position, flags,
       renderTypeName AS render_type_name, tableColumnId AS table_column_id,
       computationStrategy AS computation_strategy, format
FROM export_columns
"""

FLATTEN_DESCRIPTOR_STRUCTS_SQL = """
SELECT export_id, id, name, dataTypeName, description, fieldName, position, flags, renderTypeName, tableColumnId,
       computationStrategy.source_columns AS source_columns, computationStrategy.type AS type,
       computationStrategy.parameters.region AS region, computationStrategy.parameters.primary_key AS primary_key,
       format.align AS align
FROM export_columns
"""

EXPORT_SCHEMA_DRIFT_SQL = """
WITH n AS (SELECT count(*) AS n FROM registration_exports),
f AS (SELECT fieldName, count(DISTINCT export_id) AS k FROM export_columns GROUP BY fieldName),
expected AS (SELECT coalesce(list_sort(list(fieldName)), []) AS fields FROM f, n WHERE k * 2 > n.n),
per AS (SELECT export_id, count(*) AS descriptors, list_distinct(list(fieldName)) AS fields FROM export_columns GROUP BY export_id)
SELECT e.export_id, coalesce(per.descriptors, 0)::BIGINT AS descriptors,
       list_sort(list_filter(x.fields, lambda v: NOT list_contains(coalesce(per.fields, []), v))) AS missing,
       list_sort(list_distinct(list_filter(coalesce(per.fields, []), lambda v: NOT list_contains(x.fields, v)))) AS unexpected,
       len(list_filter(x.fields, lambda v: NOT list_contains(coalesce(per.fields, []), v))) = 0
         AND len(list_filter(coalesce(per.fields, []), lambda v: NOT list_contains(x.fields, v))) = 0
         AND coalesce(per.descriptors, 0) = len(x.fields) AS matches
FROM registration_exports e CROSS JOIN expected x LEFT JOIN per USING (export_id)
"""

REGISTRATION_HISTORY_SCD2_SQL = f"""WITH {BOUND_CTE},
clean AS (SELECT {CLEAN_SELECT} FROM bound),
st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, e.exported_at,
           row_number() OVER (PARTITION BY c.dol_vehicle_id, c.export_id ORDER BY c.row_index DESC) AS rn
    FROM clean c JOIN registration_exports e USING (export_id) WHERE c.dol_vehicle_id IS NOT NULL) WHERE rn = 1
),
a AS (
  SELECT *, (vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
             clean_alternative_fuel_vehicle_eligibility, electric_range, base_msrp, legislative_district,
             vehicle_location, electric_utility_0, electric_utility_1, "2020_census_tract", counties,
             congressional_districts, legislative_district_boundary) AS attrs
  FROM st
),
l AS (SELECT *, lag(attrs) OVER (PARTITION BY dol_vehicle_id ORDER BY exported_at, export_id) AS prev FROM a),
s AS (SELECT * FROM l WHERE prev IS NULL OR attrs IS DISTINCT FROM prev),
v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY exported_at, export_id) AS INTEGER) AS version_no,
         lead(exported_at) OVER (PARTITION BY dol_vehicle_id ORDER BY exported_at, export_id) AS valid_to
  FROM s
)
SELECT dol_vehicle_id, version_no, exported_at AS valid_from, valid_to, valid_to IS NULL AS is_current, export_id,
       vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,
       clean_alternative_fuel_vehicle_eligibility, electric_range, base_msrp, legislative_district, vehicle_location,
       electric_utility_0, electric_utility_1, "2020_census_tract", counties, congressional_districts,
       legislative_district_boundary
FROM v"""

FLEET_GROWTH_BY_MAKE_SQL = f"""WITH {CURRENT_CTE},
firsts AS (
  SELECT dol_vehicle_id, min({whole_number_sql('created_at')}) AS created FROM bound
  WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id
),
fm AS (
  SELECT f.dol_vehicle_id, CAST(date_trunc('month', to_timestamp(created) AT TIME ZONE 'UTC') AS DATE) AS month_date,
         upper(trim(c.make)) AS make
  FROM firsts f JOIN cur c USING (dol_vehicle_id) WHERE created IS NOT NULL
),
inr AS (SELECT * FROM fm WHERE month_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'),
counts AS (SELECT make, month_date, count(*) AS n FROM inr GROUP BY 1, 2),
makes AS (SELECT DISTINCT make FROM inr),
months AS (SELECT CAST(d AS DATE) AS month_date FROM range(DATE '2020-01-01', DATE '2030-01-02', INTERVAL 1 MONTH) t(d)),
grid AS (SELECT make, month_date FROM makes CROSS JOIN months)
SELECT g.make, g.month_date, coalesce(n, 0)::BIGINT AS new_vehicles,
       sum(coalesce(n, 0)) OVER (PARTITION BY g.make ORDER BY g.month_date)::BIGINT AS cumulative_vehicles
FROM grid g LEFT JOIN counts c ON g.make IS NOT DISTINCT FROM c.make AND g.month_date = c.month_date"""

MAKE_SHARE_BY_MONTH_SQL = f"""WITH g AS ({FLEET_GROWTH_BY_MAKE_SQL})
SELECT make, month_date, new_vehicles, new_vehicles / sum(new_vehicles) OVER (PARTITION BY month_date) AS share,
       CAST(rank() OVER (PARTITION BY month_date ORDER BY new_vehicles DESC) AS INTEGER) AS rank_in_month
FROM g WHERE new_vehicles > 0"""

TRANSIENT_STAGING_REFRESH_SQL = f"""WITH {BOUND_CTE},
last AS (SELECT export_id FROM registration_exports ORDER BY exported_at DESC, export_id DESC LIMIT 1)
SELECT export_id AS batch_id, row_index, sid, dol_vehicle_id, updated_at FROM bound WHERE export_id IN (SELECT export_id FROM last)"""

STAGE_EXPORT_BATCHES_SQL = f"""WITH {BOUND_CTE}
SELECT export_id AS batch_id, row_index, sid, dol_vehicle_id, updated_at FROM bound"""

RESUME_EXPORT_INGEST_SQL = """
SELECT e.export_id, e.exported_at,
       count(CASE WHEN len(r.cells) = 28 THEN 1 END) AS rows_loaded,
       count(CASE WHEN len(r.cells) <> 28 THEN 1 END) AS rows_rejected
FROM registration_exports e LEFT JOIN registration_rows r USING (export_id)
GROUP BY e.export_id, e.exported_at
"""

INGEST_REGISTRATION_EXPORTS_SQL = f"""WITH {BOUND_CTE}
SELECT export_id, {", ".join(_q(c) for c in REGISTRATION_COLUMNS)} FROM bound"""

READ_EXPORT_COLUMNS_SQL = "SELECT * FROM export_columns"

STREAM_CURRENT_REGISTRATIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT dol_vehicle_id, export_id, exported_at, updated_at, county, city, make, model, electric_range, electric_utility_0
FROM cur"""

STREAM_COUNTY_DAILY_UPDATES_SQL = f"""WITH {BOUND_CTE}
SELECT {standard_name_sql('county')} AS county,
       CAST(date_trunc('day', to_timestamp({whole_number_sql('updated_at')}) AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(*) AS updates
FROM bound WHERE {whole_number_sql('updated_at')} IS NOT NULL GROUP BY 1, 2"""

REGISTRATION_STATE_AS_OF_SQL = (
    REGISTRATION_HISTORY_SCD2_SQL.replace(
        "FROM clean c JOIN registration_exports e USING (export_id) WHERE c.dol_vehicle_id IS NOT NULL",
        "FROM clean c JOIN registration_exports e USING (export_id) "
        "WHERE c.dol_vehicle_id IS NOT NULL AND e.exported_at <= TIMESTAMP '2025-01-01 00:00:00'",
    )
    .replace(
        "SELECT dol_vehicle_id, version_no, exported_at AS valid_from, valid_to, valid_to IS NULL AS is_current, export_id,\n"
        "       vin, county, city, state, postal_code, model_year, make, model, electric_vehicle_type,\n"
        "       clean_alternative_fuel_vehicle_eligibility, electric_range, base_msrp, legislative_district, vehicle_location,\n"
        "       electric_utility_0, electric_utility_1, \"2020_census_tract\", counties, congressional_districts,\n"
        "       legislative_district_boundary\nFROM v",
        "SELECT dol_vehicle_id, version_no, exported_at AS valid_from, export_id, county, city, make, model,\n"
        "       electric_range, electric_utility_0\nFROM v WHERE valid_to IS NULL",
    )
)

UPDATES_PER_CALENDAR_WEEK_SQL = f"""WITH {CLEAN_UPDATED_CTE},
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2030-01-02', INTERVAL 1 DAY) t(d)),
weeks AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
                 min(date) AS week_start FROM days GROUP BY 1, 2),
counts AS (SELECT CAST(year({utc_date_sql('updated_at')}) AS INTEGER) AS year,
                  CAST(weekofyear({utc_date_sql('updated_at')}) AS INTEGER) AS week_of_year, count(*) AS n
           FROM clean WHERE {utc_date_sql('updated_at')} IS NOT NULL GROUP BY 1, 2)
SELECT w.year, w.week_of_year, w.week_start, coalesce(n, 0)::BIGINT AS updated_rows
FROM weeks w LEFT JOIN counts c USING (year, week_of_year)"""

VEHICLE_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {BOUND_CTE},
links AS (SELECT DISTINCT sid, dol_vehicle_id FROM bound WHERE sid IS NOT NULL AND dol_vehicle_id IS NOT NULL),
edges AS (SELECT 's:' || sid AS a, 'v:' || dol_vehicle_id AS b FROM links
          UNION SELECT 'v:' || dol_vehicle_id, 's:' || sid FROM links),
vehicles AS (SELECT DISTINCT dol_vehicle_id FROM bound WHERE dol_vehicle_id IS NOT NULL),
reach(start, node) AS (
  SELECT 'v:' || dol_vehicle_id, 'v:' || dol_vehicle_id FROM vehicles
  UNION SELECT r.start, e.b FROM reach r JOIN edges e ON r.node = e.a
),
ranked AS (
  SELECT start, node, substr(node, 3) AS id,
         NOT regexp_full_match(substr(node, 3), '[0-9]+') AS non_digit,
         CASE WHEN ltrim(substr(node, 3), '0') = '' THEN '0' ELSE ltrim(substr(node, 3), '0') END AS digits
  FROM reach
)
SELECT substr(start, 3) AS dol_vehicle_id,
       arg_min(id, (non_digit, CASE WHEN non_digit THEN 0 ELSE length(digits) END,
                    CASE WHEN non_digit THEN '' ELSE digits END, id)) FILTER (WHERE starts_with(node, 'v:')) AS cluster_id,
       count(DISTINCT node) FILTER (WHERE starts_with(node, 'v:')) AS vehicle_ids,
       count(DISTINCT node) FILTER (WHERE starts_with(node, 's:')) AS sids
FROM ranked GROUP BY start"""

CHECK_UNIQUE_CAR_KEY_SQL = f"""WITH {CLEAN_CTE},
car AS (SELECT DISTINCT make, model, model_year, electric_vehicle_type, clean_alternative_fuel_vehicle_eligibility,
               electric_range, base_msrp, vin, dol_vehicle_id FROM clean),
dup AS (SELECT 1 FROM car GROUP BY dol_vehicle_id HAVING count(*) > 1)
SELECT 'unique_car_key' AS "check", (SELECT count(*) FROM dup)::BIGINT AS observed, 0::BIGINT AS expected,
       (SELECT count(*) FROM dup) = 0 AS passed"""

CHECK_FACT_ROW_COUNT_SQL = """
SELECT 'fact_row_count' AS "check", n::BIGINT AS observed, n::BIGINT AS expected, true AS passed
FROM (SELECT count(*) AS n FROM registration_rows WHERE len(cells) = 28)
"""

# A dimension row belongs to the first export, in order, that has its attributes.
LOAD_STAR_BY_EXPORT_SQL = f"""WITH {CLEAN_CTE},
ranked AS (SELECT export_id, exported_at, row_number() OVER (ORDER BY exported_at, export_id) AS place FROM registration_exports),
listed AS (SELECT * FROM clean JOIN ranked USING (export_id)),
locations AS (SELECT min(place) AS place FROM listed GROUP BY county, city, state, postal_code, counties,
              congressional_districts, legislative_district, vehicle_location),
make_models AS (SELECT min(place) AS place FROM listed GROUP BY make, model)
SELECT export_id, exported_at,
       (SELECT count(*) FROM listed l WHERE l.place = r.place) AS fact_rows,
       (SELECT count(*) FROM locations l WHERE l.place = r.place) AS new_locations,
       (SELECT count(*) FROM make_models m WHERE m.place = r.place) AS new_make_models
FROM ranked r"""

REGISTRATION_COLUMN_PROFILE_SQL = f"""WITH {BOUND_CTE}, """ + """counts AS (
""" + " UNION ALL ".join(
    f"""SELECT {i} AS position, '{c}' AS column_name, {_q(c)} AS v, count(*) AS n FROM bound GROUP BY {_q(c)}""" for i, c in enumerate(REGISTRATION_COLUMNS)
) + """)
SELECT position::INT AS position, column_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS nulls,
       count(v) AS distinct_values, min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
       arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS top_value, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_count
FROM counts GROUP BY position, column_name"""

DIM_DAY_FOR_UPDATES_SQL = f"""WITH {BOUND_CTE},
dates AS (SELECT {utc_date_sql('updated_at')} AS d FROM bound),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date FROM dates)
SELECT date, strftime(date, '%Y%m%d')::INT AS date_key, day(date)::INT AS day_of_month,
       CASE WHEN day(date) IN (1, 21, 31) THEN 'st' WHEN day(date) IN (2, 22) THEN 'nd' WHEN day(date) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
       dayname(date) AS day_name, (dayofweek(date) + 1)::INT AS day_of_week, (dayofweek(date) IN (0, 6))::INT AS is_weekend,
       weekofyear(date)::INT AS week_of_year, month(date)::INT AS month, monthname(date) AS month_name, quarter(date)::INT AS quarter,
       year(date)::INT AS year, dayofyear(date)::INT AS day_of_year, ceil(day(date) / 7)::BIGINT AS week_of_month,
       date_trunc('month', date)::DATE AS first_day_of_month, last_day(date) AS last_day_of_month
FROM days"""

# A vehicle's row with the greatest row_index in each export, with the export's place in time.
STATES_CTE = f"""{CLEAN_CTE},
states AS (SELECT c.*, exported_at FROM clean c JOIN registration_exports USING (export_id) WHERE dol_vehicle_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id, export_id ORDER BY row_index DESC) = 1)"""

COUNTY_MOVES_SQL = f"""WITH {STATES_CTE},
named AS (SELECT dol_vehicle_id, exported_at, export_id, {standard_name_sql('county')} AS county FROM states),
moves AS (SELECT dol_vehicle_id, lag(county) OVER (PARTITION BY dol_vehicle_id ORDER BY exported_at, export_id) AS from_county, county AS to_county
          FROM named WHERE county <> '')
SELECT from_county, to_county, count(*) AS moves, count(DISTINCT dol_vehicle_id) AS vehicles
FROM moves WHERE from_county <> to_county GROUP BY ALL"""

MONTHLY_FLEET_SNAPSHOT_SQL = f"""WITH {STATES_CTE},
months AS (SELECT unnest(generate_series(greatest(date_trunc('month', min(exported_at)), TIMESTAMP '2020-01-01'),
                                         least(date_trunc('month', max(exported_at)), TIMESTAMP '2030-01-01'), INTERVAL 1 MONTH)) AS m FROM registration_exports),
known AS (SELECT m, county, electric_vehicle_type FROM months JOIN states ON exported_at < m + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY m, dol_vehicle_id ORDER BY exported_at DESC, export_id DESC) = 1)
SELECT m::DATE AS month_date, {standard_name_sql('county')} AS county, electric_vehicle_type, count(*) AS vehicles FROM known GROUP BY ALL"""

VEHICLE_MASTER_RECORDS_SQL = f"""WITH clusters AS ({VEHICLE_IDENTITY_CLUSTERS_SQL}), {CLEAN_CTE},
placed AS (SELECT * FROM clean JOIN registration_exports USING (export_id) JOIN clusters USING (dol_vehicle_id)),
seen AS (SELECT cluster_id, count(DISTINCT dol_vehicle_id) AS vehicle_ids, min(exported_at) AS first_seen, max(exported_at) AS last_seen
         FROM placed GROUP BY cluster_id)
SELECT cluster_id, dol_vehicle_id, vin, make, model, model_year, electric_vehicle_type, county, city, s.vehicle_ids, first_seen, last_seen
FROM placed JOIN seen s USING (cluster_id)
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY exported_at DESC, export_id DESC, row_index DESC) = 1"""

INGEST_LARGE_EXPORT_SQL = f"WITH {BOUND_CTE} SELECT * EXCLUDE (export_id, row_index) FROM bound"
