"""DuckDB statements of what the reports return, used to cross-check them.

Each constant is one SELECT over the stored tables, registered as views
under their own names (``consumption_feed``, ``maintenance_calendar`` ...).
All share one prefix of common table expressions that restates the parsing
rules, the star schema and the marts in plain SQL; DuckDB evaluates only the
expressions a statement references.
"""

from __future__ import annotations


def _squeeze(c: str) -> str:
    return rf"regexp_replace(regexp_replace({c}, '\s+', ' ', 'g'), '^ | $', '', 'g')"


def _name(c: str) -> str:
    words = f"string_split({_squeeze(c)}, ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def _strip(c: str) -> str:
    return rf"regexp_replace({c}, '^[ \t]+|[ \t]+$', '', 'g')"


def _num(c: str) -> str:
    t = rf"translate(regexp_replace({c}, '^\s+|\s+$', '', 'g'), ',.', '.')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END)")


def _pct(c: str) -> str:
    return f"CAST({_num(f'replace({c}, chr(37), chr(32))')} / 100 AS DECIMAL(18,6))"


def _ts(c: str) -> str:
    s = rf"regexp_replace({_squeeze(c)}, ':0([0-9]{{2}})(:|$)', ':\1\2', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, "
            f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
            f"THEN try_strptime({s}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END)")


def _master(source: str, keys: list[str], rest: list[str], key_name: str) -> str:
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest) or "1"
    part = ", ".join(keys)
    cols = ", ".join(keys + rest)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {part}) - 1 AS BIGINT) AS {key_name}, {cols} "
            f"FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn "
            f"FROM {source} WHERE {not_null}) WHERE rn = 1")


_PLANT_REST = ["max_daily_prod", "max_storage", "prod_efficiency", "storage_efficiency",
               "cost_energy", "other_cost", "fixed_monthly_cost"]
_TRUCK_REST = ["plant", "max_capacity_tons", "flat_delivery_fare", "variable_rate",
               "variable_cost_at_max", "total_cost_at_max"]
_HOSPITAL_REST = ["storage_capacity", "min_refill_pct", "price_per_ton"]

# Shared expressions: Silver, star schema, risk and financial marts.
COMMON_TABLES = f"""WITH
silver_production AS (
  SELECT CAST(ts AS DATE) AS date, ts AS event_ts, {_name('plant')} AS plant,
         {_num('production_tons')} AS production_tons, {_num('stored_tons')} AS stored_tons,
         {_num('delivered_tons')} AS delivered_tons
  FROM (SELECT *, {_ts('date')} AS ts FROM production_feed) WHERE ts IS NOT NULL),
silver_plants AS (
  SELECT {_name('plant')} AS plant, {_num('max_daily_production_tons')} AS max_daily_prod,
         {_num('max_lox_storage_capacity_tons')} AS max_storage,
         {_pct('plant_avg_production_efficiency')} AS prod_efficiency,
         {_pct('plant_avg_storage_efficiency')} AS storage_efficiency,
         {_num('cost_energy_per_ton')} AS cost_energy, {_num('other_cost_per_ton')} AS other_cost,
         {_num('fixed_monthly_cost')} AS fixed_monthly_cost
  FROM plant_feed),
silver_deliveries_all AS (
  SELECT CAST(ts AS DATE) AS date, ts AS event_ts, {_strip('truck')} AS truck,
         {_name('hospital_city')} AS hospital_city, {_name('hospital_name')} AS hospital_name,
         {_num('refill_tons')} AS refill_tons, {_num('delivery_cost')} AS delivery_cost,
         {_num('product_tot_price')} AS product_price, {_num('total_bill')} AS total_bill,
         over_delivery
  FROM (SELECT *, {_ts('date')} AS ts FROM delivery_feed)),
silver_deliveries AS (
  SELECT * FROM silver_deliveries_all WHERE date IS NOT NULL AND refill_tons IS NOT NULL),
silver_hospitals AS (
  SELECT {_name('hospital_city')} AS hospital_city, {_name('hospital_name')} AS hospital_name,
         {_num('storage_max_capacity_tons')} AS storage_capacity,
         {_pct('min_to_refill_pct')} AS min_refill_pct, {_num('price_per_ton')} AS price_per_ton
  FROM hospital_feed),
silver_consumption_all AS (
  SELECT CAST({_ts('date')} AS DATE) AS date, {_name('plant')} AS plant,
         {_name('hospital_city')} AS hospital_city, {_name('hospital_name')} AS hospital_name,
         {_num('consumption_tons')} AS consumption_tons
  FROM consumption_feed),
silver_consumption AS (
  SELECT * FROM silver_consumption_all WHERE date IS NOT NULL AND consumption_tons IS NOT NULL),
silver_trucks AS (
  SELECT {_strip('truck')} AS truck, {_name('plant')} AS plant,
         {_num('max_capacity')} AS max_capacity_tons, {_num('flat_delivery_fare')} AS flat_delivery_fare,
         {_pct('pct_delivery_in_tons')} AS variable_rate,
         {_num('delivery_in_tons')} AS variable_cost_at_max, {_num('total')} AS total_cost_at_max
  FROM truck_feed),
dim_plant AS ({_master('silver_plants', ['plant'], _PLANT_REST, 'plant_key')}),
dim_truck AS ({_master('silver_trucks', ['truck'], _TRUCK_REST, 'truck_key')}),
dim_hospital AS ({_master('silver_hospitals', ['hospital_city', 'hospital_name'], _HOSPITAL_REST,
                          'hospital_key')}),
dim_date AS (
  SELECT date, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(weekofyear(date) AS INTEGER) AS week, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         dayofweek(date) IN (0, 6) AS is_weekend, strftime(date, '%B') AS month_name
  FROM (SELECT date FROM silver_production UNION SELECT date FROM silver_deliveries
        UNION SELECT date FROM silver_consumption) WHERE date IS NOT NULL),
fact_production AS (
  SELECT CAST(year(p.date) * 10000 + month(p.date) * 100 + day(p.date) AS INTEGER) AS date_key,
         d.plant_key, p.date, p.plant, p.production_tons, p.stored_tons, p.delivered_tons,
         CAST(p.production_tons AS DOUBLE) / 4.0 AS utilisation_pct
  FROM silver_production p LEFT JOIN dim_plant d ON p.plant = d.plant),
fact_delivery AS (
  SELECT CAST(year(s.date) * 10000 + month(s.date) * 100 + day(s.date) AS INTEGER) AS date_key,
         h.hospital_key, t.truck_key, s.date, s.hospital_city, s.hospital_name, s.truck, s.refill_tons,
         s.delivery_cost, s.product_price, s.total_bill,
         CAST(s.total_bill - s.delivery_cost - s.product_price AS DECIMAL(18,6)) AS margin, s.over_delivery
  FROM silver_deliveries s LEFT JOIN dim_hospital h ON s.hospital_name = h.hospital_name
  LEFT JOIN dim_truck t ON s.truck = t.truck),
daily_consumption AS (
  SELECT date, plant, hospital_city, hospital_name, sum(consumption_tons) AS daily_consumption_tons
  FROM silver_consumption GROUP BY ALL),
fact_consumption AS (
  SELECT CAST(year(c.date) * 10000 + month(c.date) * 100 + day(c.date) AS INTEGER) AS date_key,
         h.hospital_key, c.date, c.plant, c.hospital_city, c.hospital_name, c.daily_consumption_tons
  FROM daily_consumption c LEFT JOIN dim_hospital h ON c.hospital_name = h.hospital_name),
refills AS (
  SELECT date, hospital_name, sum(refill_tons) AS refill FROM silver_deliveries GROUP BY ALL),
flow AS (
  SELECT f.*, h.storage_capacity AS cap, h.min_refill_pct AS pct,
         CASE WHEN row_number() OVER (PARTITION BY f.hospital_name, f.hospital_key, f.date
                  ORDER BY f.plant NULLS FIRST, f.hospital_city NULLS FIRST) = 1
              THEN coalesce(r.refill, 0) ELSE 0 END AS refill
  FROM fact_consumption f LEFT JOIN dim_hospital h ON f.hospital_key = h.hospital_key
  LEFT JOIN refills r ON r.date = f.date AND r.hospital_name = f.hospital_name),
levels AS (
  SELECT *, refill - daily_consumption_tons AS net,
         cap + sum(refill - daily_consumption_tons) OVER (PARTITION BY hospital_name, hospital_key
             ORDER BY date, plant NULLS FIRST, hospital_city NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_level
  FROM flow),
ledger AS (
  SELECT date, hospital_city, hospital_name, plant, daily_consumption_tons, refill, net, cap, pct, storage,
         CASE WHEN cap IS NULL OR storage IS NULL THEN 'LOW'
              WHEN storage < cap * pct THEN 'CRITICAL'
              WHEN storage < 2 * cap * pct THEN 'HIGH'
              WHEN 2 * storage < cap THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM (SELECT *, CASE WHEN cap IS NOT NULL THEN least(greatest(raw_level, 0), cap) END AS storage
        FROM levels)),
mart_dryout_risk AS (
  SELECT date, hospital_city, hospital_name, plant,
         CAST(daily_consumption_tons AS DOUBLE) AS daily_consumption_tons,
         CAST(refill AS DOUBLE) AS daily_refill_tons, CAST(net AS DOUBLE) AS net_change,
         CAST(storage AS DOUBLE) AS estimated_storage, CAST(cap AS DOUBLE) AS storage_capacity,
         CASE WHEN cap <> 0 THEN CAST(storage AS DOUBLE) / CAST(cap AS DOUBLE) END AS fill_pct,
         CAST(pct AS DOUBLE) AS min_refill_pct,
         1.0 - CASE WHEN cap <> 0 THEN CAST(storage AS DOUBLE) / CAST(cap AS DOUBLE) END AS risk_score,
         risk_level,
         CASE WHEN storage IS NULL THEN NULL
              WHEN daily_consumption_tons > 0 THEN CAST(storage AS DOUBLE) / CAST(daily_consumption_tons AS DOUBLE)
              ELSE 999.0 END AS days_to_dryout
  FROM ledger),
latest_risk_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hospital_name
      ORDER BY date DESC, plant DESC NULLS LAST, hospital_city DESC NULLS LAST, risk_score DESC NULLS LAST,
               storage_capacity DESC NULLS LAST, min_refill_pct DESC NULLS LAST) AS rn
      FROM mart_dryout_risk) WHERE rn = 1),
monthly_cost AS (
  SELECT strftime(p.date, '%Y-%m') AS year_month, p.plant, sum(p.production_tons) AS tons,
         avg(p.utilisation_pct) AS avg_utilisation, avg(p.stored_tons) AS avg_stored,
         avg(p.production_tons) AS avg_prod
  FROM fact_production p GROUP BY ALL),
monthly_revenue AS (
  SELECT strftime(f.date, '%Y-%m') AS year_month, t.plant, sum(f.total_bill) AS revenue
  FROM fact_delivery f JOIN dim_truck t ON f.truck = t.truck GROUP BY ALL),
mart_financial AS (
  SELECT c.year_month, c.plant, CAST(c.tons AS DOUBLE) AS total_production_tons,
         c.avg_utilisation, CAST(c.tons * (d.cost_energy + d.other_cost) AS DOUBLE) AS variable_cost,
         CAST(d.fixed_monthly_cost AS DOUBLE) AS fixed_monthly_cost,
         CAST(c.tons * (d.cost_energy + d.other_cost) + d.fixed_monthly_cost AS DOUBLE) AS total_cost,
         CAST(coalesce(r.revenue, 0) AS DOUBLE) AS total_revenue,
         CAST(coalesce(r.revenue, 0) - (c.tons * (d.cost_energy + d.other_cost) + d.fixed_monthly_cost)
              AS DOUBLE) AS gross_margin,
         CASE WHEN coalesce(r.revenue, 0) <> 0 THEN
              CAST(coalesce(r.revenue, 0) - (c.tons * (d.cost_energy + d.other_cost) + d.fixed_monthly_cost)
                   AS DOUBLE) / CAST(r.revenue AS DOUBLE) END AS margin_pct
  FROM monthly_cost c LEFT JOIN dim_plant d ON c.plant = d.plant
  LEFT JOIN monthly_revenue r ON r.year_month = c.year_month AND r.plant = c.plant),
recent_months AS (
  SELECT year_month, plant, total_production_tons, total_cost, total_revenue, gross_margin, margin_pct
  FROM mart_financial WHERE year_month IN (
    SELECT DISTINCT year_month FROM mart_financial WHERE year_month IS NOT NULL
    ORDER BY year_month DESC LIMIT 3)),
maintenance_status AS (
  SELECT plant, zone, last_shutdown, duration_days, interval_years,
         CAST(last_shutdown + to_years(interval_years) AS DATE) AS next_due,
         CAST(date_diff('day', DATE '2026-06-05', CAST(last_shutdown + to_years(interval_years) AS DATE))
              AS INTEGER) AS days_until_due
  FROM maintenance_calendar),
maintenance_labelled AS (
  SELECT *, CASE WHEN days_until_due < 0 THEN 'OVERDUE' WHEN days_until_due < 90 THEN 'DUE_SOON'
                 ELSE 'OK' END AS status FROM maintenance_status),
network_daily AS (
  SELECT date, CAST(sum(daily_consumption_tons) AS DOUBLE) AS demand_tons
  FROM fact_consumption GROUP BY date),
daily_demand AS (
  SELECT date, CAST(date_diff('day', (SELECT min(date) FROM network_daily), date) AS INTEGER) AS x,
         demand_tons FROM network_daily),
demand_fit AS (
  SELECT regr_slope(demand_tons, x) AS slope, regr_intercept(demand_tons, x) AS intercept,
         count(*) AS n_points, min(date) AS first_date, max(date) AS last_date FROM daily_demand),
demand_forecast AS (
  SELECT CAST(last_date + INTERVAL (h) DAY AS DATE) AS date,
         CAST(date_diff('day', first_date, CAST(last_date + INTERVAL (h) DAY AS DATE)) AS INTEGER) AS x,
         intercept + slope * date_diff('day', first_date, CAST(last_date + INTERVAL (h) DAY AS DATE))
           AS forecast_tons
  FROM demand_fit, range(1, 549) r(h) WHERE last_date IS NOT NULL),
demand_growth AS (
  SELECT cur AS current_mean, fut AS future_mean,
         CASE WHEN cur <> 0 THEN (fut / cur - 1) * 100 END AS growth_percent
  FROM (SELECT (SELECT avg(demand_tons) FROM (SELECT demand_tons FROM daily_demand ORDER BY date DESC
                LIMIT 30)) AS cur,
               (SELECT avg(forecast_tons) FROM (SELECT forecast_tons FROM demand_forecast
                ORDER BY date DESC LIMIT 30)) AS fut))
"""


def _query(select: str) -> str:
    return COMMON_TABLES + select


CLEAN_PRODUCTION_SQL = _query("SELECT * FROM silver_production")
CLEAN_PLANTS_SQL = _query("SELECT * FROM silver_plants")
CLEAN_DELIVERIES_SQL = _query("SELECT * FROM silver_deliveries")
CLEAN_HOSPITALS_SQL = _query("SELECT * FROM silver_hospitals")
CLEAN_CONSUMPTION_SQL = _query("SELECT * FROM silver_consumption")
CLEAN_TRUCKS_SQL = _query("SELECT * FROM silver_trucks")
REJECTED_FEED_ROWS_SQL = _query("""
SELECT feed, missing_column, count(*) AS rejected_rows FROM (
  SELECT 'production' AS feed, 'date' AS missing_column FROM (SELECT {ts} AS ts FROM production_feed) WHERE ts IS NULL
  UNION ALL SELECT 'deliveries', CASE WHEN date IS NULL THEN 'date' ELSE 'refill_tons' END
  FROM silver_deliveries_all WHERE date IS NULL OR refill_tons IS NULL
  UNION ALL SELECT 'consumption', CASE WHEN date IS NULL THEN 'date' ELSE 'consumption_tons' END
  FROM silver_consumption_all WHERE date IS NULL OR consumption_tons IS NULL)
GROUP BY ALL""".replace("{ts}", _ts("date")))
DIM_DATE_SQL = _query("SELECT * FROM dim_date")
DIM_PLANT_SQL = _query("SELECT * FROM dim_plant")
DIM_HOSPITAL_SQL = _query("SELECT * FROM dim_hospital")
DIM_TRUCK_SQL = _query("SELECT * FROM dim_truck")
FACT_PRODUCTION_SQL = _query("SELECT * FROM fact_production")
FACT_DELIVERY_SQL = _query("SELECT * FROM fact_delivery")
FACT_CONSUMPTION_SQL = _query("SELECT * FROM fact_consumption")
MART_DRYOUT_RISK_SQL = _query("SELECT * FROM mart_dryout_risk")
MART_FINANCIAL_SQL = _query("SELECT * FROM mart_financial")
LATEST_RISK_SNAPSHOT_SQL = _query("SELECT * FROM latest_risk_snapshot")
FILTER_SNAPSHOT_SQL = _query("""
SELECT date, hospital_city, hospital_name, plant, fill_pct, risk_level, days_to_dryout
FROM latest_risk_snapshot ORDER BY fill_pct NULLS LAST, hospital_name""")
RISK_TIER_COUNTS_SQL = _query("""
SELECT count(*) AS total_hospitals, count_if(risk_level = 'CRITICAL') AS critical,
       count_if(risk_level = 'HIGH') AS high, count_if(risk_level = 'MEDIUM') AS medium,
       count_if(risk_level = 'LOW') AS low FROM latest_risk_snapshot""")
RISK_HEADLINE_SQL = _query("""
SELECT count_if(risk_level = 'CRITICAL') AS critical_hospital_days,
       count(DISTINCT hospital_name) AS hospitals_monitored,
       count(DISTINCT CASE WHEN risk_level = 'CRITICAL' THEN hospital_name END) AS hospitals_ever_critical
FROM mart_dryout_risk""")
RISK_WINDOW_SUMMARY_SQL = _query("""
SELECT hospital_city, hospital_name,
       arg_max(fill_pct, row(date, plant)) AS latest_fill_pct,
       arg_max(risk_level, row(date, plant)) AS latest_risk_level,
       arg_max(days_to_dryout, row(date, plant)) AS latest_days_to_dryout,
       min(fill_pct) AS min_fill_pct, avg(daily_consumption_tons) AS avg_daily_consumption
FROM (SELECT *, row_number() OVER (PARTITION BY hospital_city, hospital_name
        ORDER BY date DESC, plant DESC NULLS LAST) AS rn
      FROM mart_dryout_risk WHERE date BETWEEN DATE '2024-12-28' AND DATE '2024-12-31')
GROUP BY ALL""").replace(
    "arg_max(fill_pct, row(date, plant))", "max(CASE WHEN rn = 1 THEN fill_pct END)").replace(
    "arg_max(risk_level, row(date, plant))", "max(CASE WHEN rn = 1 THEN risk_level END)").replace(
    "arg_max(days_to_dryout, row(date, plant))", "max(CASE WHEN rn = 1 THEN days_to_dryout END)")
ACTIVE_ALERTS_SQL = _query("""
SELECT date, hospital_city, hospital_name, risk_level, fill_pct,
       CASE WHEN days_to_dryout < 999 THEN days_to_dryout END AS days_to_dryout
FROM latest_risk_snapshot WHERE risk_level IN ('CRITICAL', 'HIGH')""")
CRITICAL_ALERTS_SQL = _query("""
SELECT 'CRITICAL' AS severity, hospital_name AS hospital, hospital_city AS city,
       CAST(round(CAST(fill_pct AS DECIMAL(38,12)) * 100, 1) AS DOUBLE) AS fill_percent,
       CAST(round(CAST(days_to_dryout AS DECIMAL(38,12)), 1) AS DOUBLE) AS days_to_dryout,
       'Dispatch truck to ' || hospital_name || ' immediately' AS action
FROM latest_risk_snapshot WHERE risk_level = 'CRITICAL'""")
MOST_CRITICAL_HOSPITALS_SQL = _query("""
SELECT hospital_name, count(*) AS critical_days FROM mart_dryout_risk
WHERE risk_level = 'CRITICAL' AND hospital_name IS NOT NULL
GROUP BY hospital_name ORDER BY critical_days DESC, hospital_name LIMIT 5""")
RISK_EVOLUTION_SQL = _query("""
SELECT date, hospital_city, hospital_name, plant, fill_pct, risk_level FROM mart_dryout_risk
WHERE hospital_name IN (SELECT hospital_name FROM mart_dryout_risk
  WHERE risk_level = 'CRITICAL' AND hospital_name IS NOT NULL
  GROUP BY hospital_name ORDER BY count(*) DESC, hospital_name LIMIT 5)""")
REFILL_TRIGGERS_SQL = _query("""
SELECT date, hospital_city, hospital_name, plant, CAST(storage AS DOUBLE) AS estimated_storage,
       CAST(cap AS DOUBLE) AS storage_capacity, CAST(pct AS DOUBLE) AS min_refill_pct, risk_level
FROM ledger WHERE storage <= cap * pct""")
REFILL_ACTIONS_SQL = _query("""
SELECT hospital_city, hospital_name, risk_level,
       CASE risk_level WHEN 'CRITICAL' THEN 'Dispatch truck now' WHEN 'HIGH' THEN 'Urgent refill within 24h'
            WHEN 'MEDIUM' THEN 'Planned refill within 72h' WHEN 'LOW' THEN 'Normal schedule' END AS action,
       CAST(CASE risk_level WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 24 WHEN 'MEDIUM' THEN 72 END AS INTEGER)
         AS deadline_hours
FROM latest_risk_snapshot""")
DISTINCT_CITIES_SQL = _query(
    "SELECT DISTINCT hospital_city FROM mart_dryout_risk WHERE hospital_city IS NOT NULL ORDER BY 1")
DISTINCT_PLANTS_SQL = _query(
    "SELECT DISTINCT plant FROM fact_production WHERE plant IS NOT NULL ORDER BY 1")
MONTHLY_OUTPUT_SQL = _query("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, plant,
       CAST(sum(production_tons) AS DOUBLE) AS production_tons FROM fact_production GROUP BY ALL""")
PLANT_UTILISATION_SQL = _query(
    "SELECT plant, avg(utilisation_pct) AS avg_utilisation FROM fact_production GROUP BY plant")
PLANT_STATUS_SQL = _query("""
SELECT plant, CAST(avg(production_tons) AS DOUBLE) AS avg_production_tons,
       avg(utilisation_pct) AS avg_utilisation FROM fact_production
WHERE date BETWEEN (SELECT max(date) FROM fact_production) - 30 AND (SELECT max(date) FROM fact_production)
GROUP BY plant""")
EFFECTIVE_CAPACITY_SQL = _query("""
SELECT plant, CAST(max_daily_prod * prod_efficiency AS DOUBLE) AS effective_daily_prod,
       CAST(max_storage * storage_efficiency AS DOUBLE) AS effective_storage,
       CAST(cost_energy + other_cost AS DOUBLE) AS variable_cost_per_ton FROM dim_plant""")
CAPACITY_VIOLATIONS_SQL = _query("""
SELECT p.plant, p.event_ts, CAST(p.production_tons AS DOUBLE) AS production_tons,
       CAST(p.stored_tons AS DOUBLE) AS stored_tons, CAST(d.max_daily_prod AS DOUBLE) AS max_daily_prod,
       CAST(d.max_storage AS DOUBLE) AS max_storage,
       coalesce(p.stored_tons > d.max_storage, false) AS over_storage,
       coalesce(p.production_tons > d.max_daily_prod, false) AS over_production
FROM silver_production p JOIN dim_plant d ON p.plant = d.plant
WHERE coalesce(p.stored_tons > d.max_storage, false) OR coalesce(p.production_tons > d.max_daily_prod, false)""")
FINANCIAL_TOTALS_SQL = _query("""
SELECT rev AS total_revenue, cost AS total_cost, rev - cost AS gross_margin,
       CASE WHEN rev = 0 THEN 0.0 ELSE (rev - cost) / rev * 100 END AS margin_percent
FROM (SELECT sum(total_revenue) AS rev, sum(total_cost) AS cost FROM mart_financial)""")
FINANCIAL_BY_MONTH_SQL = _query("""
SELECT year_month, sum(total_revenue) AS total_revenue, sum(total_cost) AS total_cost,
       sum(gross_margin) AS gross_margin FROM mart_financial GROUP BY year_month""")
FINANCIAL_BY_PLANT_SQL = _query("""
SELECT plant, sum(total_revenue) AS total_revenue, sum(total_cost) AS total_cost,
       sum(gross_margin) AS gross_margin,
       CASE WHEN sum(total_revenue) <> 0 THEN sum(gross_margin) / sum(total_revenue) * 100 END AS margin_percent
FROM mart_financial GROUP BY plant""")
RECENT_MONTHS_SQL = _query("SELECT * FROM recent_months")
RECENT_FINANCIAL_BY_MONTH_SQL = _query("""
SELECT year_month, sum(total_revenue) AS total_revenue, sum(total_cost) AS total_cost,
       sum(gross_margin) AS gross_margin,
       CASE WHEN sum(total_revenue) <> 0 THEN sum(gross_margin) / sum(total_revenue) END AS margin_pct
FROM recent_months GROUP BY year_month""")
RECENT_FINANCIAL_BY_PLANT_SQL = _query("""
SELECT plant, sum(total_revenue) AS total_revenue, sum(total_cost) AS total_cost,
       avg(margin_pct) AS avg_margin_pct FROM recent_months GROUP BY plant""")
TARIFF_AUDIT_SQL = _query("""
SELECT truck, plant, CAST(max_capacity_tons * 1000 * variable_rate AS DOUBLE) AS expected_variable,
       CAST(flat_delivery_fare + max_capacity_tons * 1000 * variable_rate AS DOUBLE) AS expected_total,
       CAST(variable_cost_at_max - max_capacity_tons * 1000 * variable_rate AS DOUBLE) AS variable_diff,
       CAST(total_cost_at_max - (flat_delivery_fare + max_capacity_tons * 1000 * variable_rate) AS DOUBLE)
         AS total_diff
FROM dim_truck""")
INVOICE_AUDIT_SQL = _query("""
SELECT date, truck, hospital_city, hospital_name, CAST(refill_tons AS DOUBLE) AS refill_tons,
       CAST(pd AS DOUBLE) AS product_diff, CAST(cd AS DOUBLE) AS cost_diff, CAST(td AS DOUBLE) AS total_diff
FROM (SELECT s.*, s.product_price - s.refill_tons * h.price_per_ton AS pd,
             s.delivery_cost - (t.flat_delivery_fare + s.refill_tons * 1000 * t.variable_rate) AS cd,
             s.total_bill - (s.delivery_cost + s.product_price) AS td
      FROM silver_deliveries s LEFT JOIN dim_hospital h ON s.hospital_name = h.hospital_name
      LEFT JOIN dim_truck t ON s.truck = t.truck)
WHERE coalesce(pd <> 0, false) OR coalesce(cd <> 0, false) OR coalesce(td <> 0, false)""")
DELIVERY_MARGIN_SQL = _query("""
SELECT s.date, s.truck, t.plant, s.hospital_city, s.hospital_name,
       CAST(s.product_price AS DOUBLE) AS product_price,
       CAST(s.refill_tons * (p.cost_energy + p.other_cost) AS DOUBLE) AS production_cost,
       CAST(s.delivery_cost AS DOUBLE) AS delivery_cost,
       CAST(s.product_price - s.refill_tons * (p.cost_energy + p.other_cost) - s.delivery_cost AS DOUBLE)
         AS real_margin
FROM silver_deliveries s LEFT JOIN dim_truck t ON s.truck = t.truck
LEFT JOIN dim_plant p ON t.plant = p.plant""")
DELIVERY_MARGIN_BY_PLANT_SQL = _query("""
SELECT t.plant, count(*) AS deliveries, CAST(sum(s.product_price) AS DOUBLE) AS product_revenue,
       CAST(sum(s.refill_tons * (p.cost_energy + p.other_cost)) AS DOUBLE) AS production_cost,
       CAST(sum(s.delivery_cost) AS DOUBLE) AS delivery_cost,
       CAST(sum(s.product_price - s.refill_tons * (p.cost_energy + p.other_cost) - s.delivery_cost) AS DOUBLE)
         AS real_margin
FROM silver_deliveries s LEFT JOIN dim_truck t ON s.truck = t.truck
LEFT JOIN dim_plant p ON t.plant = p.plant GROUP BY t.plant""")
MAINTENANCE_STATUS_SQL = _query("SELECT * FROM maintenance_labelled ORDER BY days_until_due, plant")
MAINTENANCE_TIMELINE_SQL = _query("""
SELECT plant, 'last' AS phase, last_shutdown AS start_date,
       CAST(last_shutdown + duration_days AS DATE) AS end_date, status FROM maintenance_labelled
UNION ALL
SELECT plant, 'next', next_due, CAST(next_due + duration_days AS DATE), status FROM maintenance_labelled""")
MAINTENANCE_COUNTS_SQL = _query("""
SELECT count_if(status = 'OVERDUE') AS overdue, count_if(status = 'DUE_SOON') AS due_soon,
       count_if(status = 'OK') AS on_schedule FROM maintenance_labelled""")
MAINTENANCE_CONFLICTS_SQL = _query("""
SELECT a.zone, least(a.plant, b.plant) AS plant_a, greatest(a.plant, b.plant) AS plant_b,
       CASE WHEN a.plant < b.plant THEN a.s ELSE b.s END AS start_a,
       CASE WHEN a.plant < b.plant THEN b.s ELSE a.s END AS start_b,
       CAST(date_diff('day', a.e, b.s) AS INTEGER) AS gap
FROM (SELECT plant, zone, next_due AS s, CAST(next_due + duration_days AS DATE) AS e FROM maintenance_labelled) a
JOIN (SELECT plant, zone, next_due AS s, CAST(next_due + duration_days AS DATE) AS e FROM maintenance_labelled) b
  ON a.zone = b.zone AND a.plant <> b.plant AND row(a.s, a.e, a.plant) < row(b.s, b.e, b.plant)
WHERE date_diff('day', a.e, b.s) < 60""")
DAILY_DEMAND_SQL = _query("SELECT * FROM daily_demand")
DEMAND_TREND_SQL = _query("SELECT slope, intercept, n_points FROM demand_fit")
DEMAND_FORECAST_SQL = _query("""
SELECT date, x, forecast_tons, forecast_tons * 0.9 AS lower_tons, forecast_tons * 1.1 AS upper_tons
FROM demand_forecast""")
DEMAND_GROWTH_SQL = _query("SELECT * FROM demand_growth")
MISSING_DAYS_SQL = _query("""
SELECT hospital_name, CAST(d AS DATE) AS date FROM (
  SELECT hospital_name, date, lead(date) OVER (PARTITION BY hospital_name ORDER BY date) AS nxt
  FROM (SELECT DISTINCT hospital_name, date FROM fact_consumption WHERE hospital_name IS NOT NULL)),
  LATERAL (SELECT unnest(generate_series(date + 1, nxt - 1, INTERVAL 1 DAY)) AS d)
WHERE date_diff('day', date, nxt) > 1""")
CONSUMPTION_OUTLIERS_SQL = _query("""
SELECT c.date, c.hospital_city, c.hospital_name, c.plant, CAST(c.consumption_tons AS DOUBLE) AS consumption_tons,
       CAST(m.med AS DOUBLE) AS hospital_median
FROM silver_consumption c JOIN (SELECT hospital_name, median(consumption_tons) AS med
                                FROM silver_consumption GROUP BY hospital_name) m
  ON c.hospital_name IS NOT DISTINCT FROM m.hospital_name
WHERE c.consumption_tons < 0.2 * m.med""")
HOSPITAL_DEMAND_TRENDS_SQL = _query("""
SELECT hospital_name, regr_slope(demand_tons, x) AS slope, regr_intercept(demand_tons, x) AS intercept,
       count(*) AS n_points
FROM (SELECT hospital_name, date, date_diff('day', min(date) OVER (PARTITION BY hospital_name), date) AS x,
             demand_tons FROM (SELECT hospital_name, date, CAST(sum(daily_consumption_tons) AS DOUBLE) AS demand_tons
                               FROM fact_consumption GROUP BY ALL))
GROUP BY hospital_name""")
TELEMETRY_DECODE_ERRORS_SQL = _query("""
SELECT topic, partition_id, msg_offset, ingest_ts, msg_key, reason FROM (
  SELECT *, CASE WHEN value IS NULL OR NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT'
                   THEN 'bad_json'
                 WHEN NOT coalesce(regexp_full_match(json_extract_string(value, '$.event_time'),
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?'), false)
                      OR try_strptime(json_extract_string(value, '$.event_time'),
                                      ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) IS NULL
                   THEN 'no_event_time'
                 WHEN topic = 'oxygen.production.readings'
                      AND coalesce(json_extract(value, '$.sensor_ok') = 'true'::JSON, false) = false
                   THEN 'sensor_not_ok' END AS reason
  FROM sensor_messages) WHERE reason IS NOT NULL""")

PRODUCTION_SUMMARY_SQL = _query("""
SELECT plant, CAST(avg(production_tons) AS DOUBLE) AS avg_production_tons,
       CAST(sum(production_tons) AS DOUBLE) AS total_production_tons,
       CAST(max(CASE WHEN rn = 1 THEN stored_tons END) AS DOUBLE) AS latest_stored_tons,
       avg(utilisation_pct) AS avg_utilisation
FROM (SELECT *, row_number() OVER (PARTITION BY plant ORDER BY date DESC, stored_tons DESC NULLS LAST) AS rn
      FROM fact_production WHERE date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
GROUP BY plant""")
PLANT_KPIS_SQL = _query("""
SELECT plant, CAST(avg(production_tons) AS DOUBLE) AS avg_production_tons,
       avg(utilisation_pct) AS avg_utilisation,
       CAST(max(CASE WHEN rn = 1 THEN stored_tons END) AS DOUBLE) AS latest_stored_tons
FROM (SELECT *, row_number() OVER (PARTITION BY plant ORDER BY date DESC, stored_tons DESC NULLS LAST) AS rn,
             max(date) OVER (PARTITION BY plant) AS anchor FROM fact_production)
WHERE date BETWEEN anchor - 30 AND anchor GROUP BY plant""")
PLANT_HISTORY_SQL = _query("""
SELECT date, plant, production_tons, stored_tons, delivered_tons FROM fact_production
WHERE plant = (SELECT min(plant) FROM fact_production)""")
STORAGE_BALANCE_SQL = _query("""
SELECT plant, event_ts, CAST(production_tons AS DOUBLE) AS production_tons,
       CAST(stored_tons AS DOUBLE) AS stored_tons, CAST(delivered_tons AS DOUBLE) AS delivered_tons,
       CAST(expected AS DOUBLE) AS expected_stored, CAST(stored_tons - expected AS DOUBLE) AS residual
FROM (SELECT *, lag(stored_tons) OVER (PARTITION BY plant ORDER BY event_ts NULLS FIRST,
               production_tons NULLS FIRST, stored_tons NULLS FIRST, delivered_tons NULLS FIRST)
               + production_tons - coalesce(delivered_tons, 0) AS expected
      FROM silver_production WHERE plant IS NOT NULL)""")
PLANT_DISPATCHES_SQL = _query("""
SELECT plant, event_ts, date, CAST(delivered_tons AS DOUBLE) AS delivered_tons,
       CAST(date_diff('day', lag(date) OVER (PARTITION BY plant ORDER BY event_ts, delivered_tons), date)
            AS INTEGER) AS days_since_previous
FROM silver_production WHERE plant IS NOT NULL AND delivered_tons IS NOT NULL""")
PLANT_EFFICIENCY_SQL = _query("""
SELECT c.year_month, c.plant,
       CASE WHEN d.max_storage <> 0 THEN CAST(c.avg_stored AS DOUBLE) / CAST(d.max_storage AS DOUBLE) END
         AS storage_utilisation,
       CASE WHEN d.max_daily_prod <> 0 THEN CAST(c.avg_prod AS DOUBLE) / CAST(d.max_daily_prod AS DOUBLE) END
         AS production_ratio,
       CASE WHEN c.tons <> 0 THEN CAST(c.tons * (d.cost_energy + d.other_cost) + d.fixed_monthly_cost AS DOUBLE)
            / CAST(c.tons AS DOUBLE) END AS cost_per_ton
FROM monthly_cost c LEFT JOIN dim_plant d ON c.plant = d.plant""")
LOWEST_FILL_HOSPITALS_SQL = RISK_WINDOW_SUMMARY_SQL + """
ORDER BY latest_fill_pct NULLS LAST, hospital_name NULLS LAST, hospital_city NULLS LAST LIMIT 10"""
HOSPITAL_HISTORY_SQL = _query("""
, pick AS (SELECT hospital_name FROM latest_risk_snapshot WHERE hospital_name IS NOT NULL
           ORDER BY CASE WHEN risk_level = 'CRITICAL' THEN 0 ELSE 1 END,
                    CASE WHEN risk_level = 'CRITICAL' THEN fill_pct END NULLS LAST, hospital_name LIMIT 1),
fills AS (SELECT date, fill_pct, risk_level FROM (
            SELECT *, row_number() OVER (PARTITION BY date ORDER BY plant DESC NULLS LAST,
                                         hospital_city DESC NULLS LAST) AS rn
            FROM mart_dryout_risk WHERE hospital_name = (SELECT hospital_name FROM pick)) WHERE rn = 1),
drops AS (SELECT date, CAST(sum(refill_tons) AS DOUBLE) AS refill_tons FROM silver_deliveries
          WHERE hospital_name = (SELECT hospital_name FROM pick) GROUP BY date)
SELECT (SELECT hospital_name FROM pick) AS hospital_name, coalesce(f.date, d.date) AS date,
       f.fill_pct, f.risk_level, d.refill_tons
FROM fills f FULL OUTER JOIN drops d ON f.date = d.date""")
DUPLICATE_KEYS_SQL = _query("""
SELECT table_name, key_value, count(*) AS occurrences FROM (
  SELECT 'plants' AS table_name, coalesce(plant, '') AS key_value FROM silver_plants
  UNION ALL SELECT 'hospitals', coalesce(hospital_city, '') || ' | ' || coalesce(hospital_name, '')
  FROM silver_hospitals
  UNION ALL SELECT 'trucks', coalesce(truck, '') FROM silver_trucks
  UNION ALL SELECT 'production', coalesce(strftime(event_ts, '%Y-%m-%d %H:%M:%S'), '') || ' | '
                   || coalesce(plant, '') FROM silver_production
  UNION ALL SELECT 'deliveries', coalesce(strftime(event_ts, '%Y-%m-%d %H:%M:%S'), '') || ' | '
                   || coalesce(truck, '') || ' | ' || coalesce(hospital_city, '') || ' | '
                   || coalesce(hospital_name, '') FROM silver_deliveries)
GROUP BY ALL HAVING count(*) > 1""")
ORPHAN_ROWS_SQL = _query("""
SELECT source, ref_column, value, count(*) AS rows FROM (
  SELECT 'consumption' AS source, 'hospital_name' AS ref_column, hospital_name AS value FROM silver_consumption
  WHERE hospital_name NOT IN (SELECT hospital_name FROM dim_hospital)
  UNION ALL SELECT 'deliveries', 'hospital_name', hospital_name FROM silver_deliveries
  WHERE hospital_name NOT IN (SELECT hospital_name FROM dim_hospital)
  UNION ALL SELECT 'consumption', 'plant', plant FROM silver_consumption
  WHERE plant NOT IN (SELECT plant FROM dim_plant)
  UNION ALL SELECT 'production', 'plant', plant FROM silver_production
  WHERE plant NOT IN (SELECT plant FROM dim_plant)
  UNION ALL SELECT 'trucks', 'plant', plant FROM silver_trucks WHERE plant NOT IN (SELECT plant FROM dim_plant)
  UNION ALL SELECT 'deliveries', 'truck', truck FROM silver_deliveries
  WHERE truck NOT IN (SELECT truck FROM dim_truck))
WHERE value IS NOT NULL GROUP BY ALL""")
CAPACITY_SCENARIOS_SQL = _query("""
SELECT scenario, factor, capacity_tons, future_mean AS future_demand,
       CASE WHEN future_mean <> 0 THEN (capacity_tons * factor / future_mean - 1) * 100 END AS headroom_percent
FROM (SELECT CAST(sum(m) AS DOUBLE) AS capacity_tons FROM (
        SELECT avg(production_tons) AS m FROM fact_production GROUP BY plant)),
     demand_growth,
     (VALUES ('all plants', 1.0::DOUBLE), ('one plant down', 0.8::DOUBLE), ('two plants down', 0.6::DOUBLE))
       s(scenario, factor)""")
HOSPITAL_DEMAND_GROWTH_SQL = _query("""
, series AS (SELECT hospital_name, date, CAST(sum(daily_consumption_tons) AS DOUBLE) AS demand_tons
             FROM fact_consumption GROUP BY ALL),
indexed AS (SELECT *, date_diff('day', min(date) OVER (PARTITION BY hospital_name), date) AS x,
                   row_number() OVER (PARTITION BY hospital_name ORDER BY date DESC) AS rn FROM series),
fits AS (SELECT hospital_name, regr_slope(demand_tons, x) AS slope, regr_intercept(demand_tons, x) AS intercept,
                max(x) AS last_x, avg(CASE WHEN rn <= 30 THEN demand_tons END) AS cur
         FROM indexed GROUP BY hospital_name),
future AS (SELECT hospital_name, avg(intercept + slope * (last_x + h)) AS fut
           FROM fits, range(519, 549) r(h) GROUP BY hospital_name)
SELECT f.hospital_name, CASE WHEN slope IS NOT NULL THEN cur END AS current_mean,
       CASE WHEN slope IS NOT NULL THEN u.fut END AS future_mean,
       CASE WHEN slope IS NOT NULL AND cur <> 0 THEN (u.fut / cur - 1) * 100 END AS growth_percent
FROM fits f JOIN future u ON f.hospital_name IS NOT DISTINCT FROM u.hospital_name""")
INGEST_BRONZE_FEEDS_SQL = """
SELECT 'production' AS table_name, count(*) AS row_count FROM production_feed
UNION ALL SELECT 'plants', count(*) FROM plant_feed
UNION ALL SELECT 'deliveries', count(*) FROM delivery_feed
UNION ALL SELECT 'hospitals', count(*) FROM hospital_feed
UNION ALL SELECT 'consumption', count(*) FROM consumption_feed
UNION ALL SELECT 'trucks', count(*) FROM truck_feed"""
_SILVER_COUNTS = """
SELECT 'production' AS table_name, count(*) AS row_count FROM silver_production
UNION ALL SELECT 'plants', count(*) FROM silver_plants
UNION ALL SELECT 'deliveries', count(*) FROM silver_deliveries
UNION ALL SELECT 'hospitals', count(*) FROM silver_hospitals
UNION ALL SELECT 'consumption', count(*) FROM silver_consumption
UNION ALL SELECT 'trucks', count(*) FROM silver_trucks"""
_GOLD_COUNTS = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_plant', count(*) FROM dim_plant
UNION ALL SELECT 'dim_hospital', count(*) FROM dim_hospital
UNION ALL SELECT 'dim_truck', count(*) FROM dim_truck
UNION ALL SELECT 'fact_production', count(*) FROM fact_production
UNION ALL SELECT 'fact_delivery', count(*) FROM fact_delivery
UNION ALL SELECT 'fact_consumption', count(*) FROM fact_consumption
UNION ALL SELECT 'mart_dryout_risk', count(*) FROM mart_dryout_risk
UNION ALL SELECT 'mart_financial', count(*) FROM mart_financial"""
BUILD_SILVER_LAYER_SQL = _query(_SILVER_COUNTS)
BUILD_GOLD_LAYER_SQL = _query(_GOLD_COUNTS)
REFRESH_LAKEHOUSE_SQL = _query(f"""
SELECT 'bronze' AS layer, * FROM ({INGEST_BRONZE_FEEDS_SQL})
UNION ALL SELECT 'silver', * FROM ({_SILVER_COUNTS})
UNION ALL SELECT 'gold', * FROM ({_GOLD_COUNTS})""")
_STREAM_MESSAGES = r"""
, decoded AS (
  SELECT topic, value, json_extract_string(value, '$.event_time') AS event_time,
         json_extract_string(value, '$.plant') AS plant,
         json_extract_string(value, '$.hospital_name') AS hospital_name,
         json_extract_string(value, '$.hospital_city') AS hospital_city,
         TRY_CAST(json_extract(value, '$.production_rate_tons_per_min') AS DOUBLE) AS production_rate,
         TRY_CAST(json_extract(value, '$.consumption_tons_per_min') AS DOUBLE) AS consumption_rate,
         TRY_CAST(json_extract(value, '$.sensor_ok') AS BOOLEAN) AS sensor_ok
  FROM sensor_messages WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                 THEN try_strptime(event_time, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS event_ts
  FROM decoded)"""
STREAM_PRODUCTION_TOTALS_SQL = _query(_STREAM_MESSAGES + """
, counted AS (SELECT * FROM timed WHERE topic = 'oxygen.production.readings' AND sensor_ok
              AND event_ts IS NOT NULL)
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE AS window_end, plant,
       sum(production_rate) AS production_tons_window, count(*) AS readings
FROM counted GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE
       <= (SELECT max(event_ts) FROM counted) - INTERVAL 2 MINUTE""")
STREAM_CONSUMPTION_TOTALS_SQL = _query(_STREAM_MESSAGES + """
, counted AS (SELECT * FROM timed WHERE topic = 'oxygen.consumption.readings' AND event_ts IS NOT NULL)
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE AS window_end,
       hospital_name, hospital_city, plant,
       sum(consumption_rate) AS consumption_tons_window, count(*) AS readings
FROM counted GROUP BY 1, 2, 3, 4, 5
HAVING time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE
       <= (SELECT max(event_ts) FROM counted) - INTERVAL 2 MINUTE""")

DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join([
    f"SELECT 'rejected_rows' AS check_name, CAST(coalesce(sum(rejected_rows), 0) AS BIGINT) AS findings "
    f"FROM ({REJECTED_FEED_ROWS_SQL})",
    f"SELECT 'duplicate_keys', count(*) FROM ({DUPLICATE_KEYS_SQL})",
    f"SELECT 'orphan_rows', CAST(coalesce(sum(rows), 0) AS BIGINT) FROM ({ORPHAN_ROWS_SQL})",
    f"SELECT 'missing_days', count(*) FROM ({MISSING_DAYS_SQL})",
    f"SELECT 'consumption_outliers', count(*) FROM ({CONSUMPTION_OUTLIERS_SQL})",
    f"SELECT 'capacity_violations', count(*) FROM ({CAPACITY_VIOLATIONS_SQL})",
    f"SELECT 'invoice_mismatches', count(*) FROM ({INVOICE_AUDIT_SQL})",
    f"SELECT 'tariff_mismatches', count(*) FROM ({TARIFF_AUDIT_SQL}) "
    f"WHERE coalesce(variable_diff <> 0, false) OR coalesce(total_diff <> 0, false)",
    f"SELECT 'telemetry_decode_errors', count(*) FROM ({TELEMETRY_DECODE_ERRORS_SQL})",
])

OVERLOADED_DELIVERIES_SQL = _query("""
SELECT s.date, s.event_ts, s.truck, s.hospital_city, s.hospital_name, CAST(s.refill_tons AS DOUBLE) AS refill_tons,
       CAST(t.max_capacity_tons AS DOUBLE) AS max_capacity_tons,
       CAST(s.refill_tons - t.max_capacity_tons AS DOUBLE) AS excess_tons
FROM silver_deliveries s JOIN dim_truck t ON s.truck = t.truck WHERE s.refill_tons > t.max_capacity_tons""")
REFILL_LEAD_TIMES_SQL = _query("""
, triggers AS (SELECT DISTINCT hospital_name, date FROM ledger
               WHERE hospital_name IS NOT NULL AND storage <= cap * pct),
drops AS (SELECT DISTINCT hospital_name, date FROM silver_deliveries WHERE hospital_name IS NOT NULL)
SELECT t.hospital_name, t.date AS trigger_date, min(d.date) AS next_delivery,
       CAST(date_diff('day', t.date, min(d.date)) AS INTEGER) AS lead_days
FROM triggers t LEFT JOIN drops d ON d.hospital_name = t.hospital_name AND d.date >= t.date
GROUP BY t.hospital_name, t.date""")

# Query name -> statement, for every report that has one.
ORACLE_SQL = {
    name[:-4].lower(): value for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
