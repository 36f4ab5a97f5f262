WITH days AS (SELECT DISTINCT date FROM daily_sales),
quotes AS (SELECT date, dcoilwtico FROM days JOIN oil_prices_filled USING (date))
SELECT
    days.date,
    coalesce(earlier.dcoilwtico, later.dcoilwtico) AS dcoilwtico,
    coalesce(earlier.date, later.date) AS source_date
FROM days
ASOF LEFT JOIN quotes AS earlier ON days.date >= earlier.date
ASOF LEFT JOIN quotes AS later ON days.date <= later.date
